SELECT * EXCLUDE (deleted, change_id, changed_at, logged_at), change_id AS last_change_id
FROM ${item_events}
QUALIFY NOT deleted AND row_number() OVER (
    PARTITION BY source_file, source_row ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
