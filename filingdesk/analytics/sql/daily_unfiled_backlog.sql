WITH dated AS (FROM ${clean_items} WHERE objection_date IS NOT NULL),
calendar AS (
    SELECT series,
           unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS backlog_date
    FROM (SELECT DISTINCT series FROM dated)
), open_days AS (
    SELECT series, invoice_no, patient_no, amount,
           unnest(range(greatest(objection_date, DATE '2022-01-01'),
                        least(filing_date, DATE '2025-01-01'), INTERVAL 1 DAY))::DATE AS day
    FROM dated
), backlog AS (
    SELECT series, day, count(*) AS n_items, count(DISTINCT (invoice_no, patient_no)) AS n_invoices,
           sum(amount) AS amount
    FROM open_days GROUP BY series, day
)
SELECT calendar.series, backlog_date, coalesce(n_items, 0) AS n_open_items,
       coalesce(n_invoices, 0) AS n_open_invoices, coalesce(amount, 0) AS open_amount
FROM calendar
LEFT JOIN backlog ON calendar.series IS NOT DISTINCT FROM backlog.series AND backlog_date = day
