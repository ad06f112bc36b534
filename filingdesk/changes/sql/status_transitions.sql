WITH raw AS ${item_history}
SELECT earlier.estatus1 AS from_status, later.estatus1 AS to_status, count(*) AS n_transitions,
       count(DISTINCT (source_file, source_row)) AS n_items,
       coalesce(sum(later.read_amount), 0) AS amount
FROM raw earlier JOIN ${text_readings} later USING (source_file, source_row)
WHERE later.version_no = earlier.version_no + 1 AND earlier.estatus1 IS DISTINCT FROM later.estatus1
GROUP BY from_status, to_status
