WITH month_ends AS (
    SELECT last_day(make_date(2025, month, 1)) AS month_end FROM range(1, 7) months (month)
), raw AS (
    SELECT * REPLACE ({'month_end': month_end, 'known': known} AS source_file)
    FROM (SELECT month_end, unnest([false, true]) AS known FROM month_ends)
    JOIN ${item_events} events
        ON changed_at IS NULL
        OR changed_at::DATE <= month_end AND (NOT known OR logged_at::DATE <= month_end)
    QUALIFY NOT deleted AND row_number() OVER (
        PARTITION BY month_end, known, events.source_file, source_row
        ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
), invoices AS (
    -- Cleaning passes source_file through, so it carries the name of the snapshot here.
    SELECT source_file.month_end, source_file.known, count(*) AS n_items, sum(amount) AS amount,
           CASE WHEN min(state) = max(state) THEN 'T' || min(state) ELSE 'T5' END AS category
    FROM (WITH items AS ${accepted_rows} FROM ${classified_rows})
    GROUP BY source_file, series, invoice_no, patient_no
)
SELECT month_end, category, count(*) FILTER (NOT known) AS n_invoices,
       coalesce(sum(n_items) FILTER (NOT known), 0)::BIGINT AS n_items,
       coalesce(sum(amount) FILTER (NOT known), 0) AS amount,
       count(*) FILTER (known) AS n_invoices_known
FROM (SELECT month_end, unnest(['T1', 'T2', 'T3', 'T4', 'T5']) AS category FROM month_ends)
LEFT JOIN invoices USING (month_end, category)
GROUP BY month_end, category
