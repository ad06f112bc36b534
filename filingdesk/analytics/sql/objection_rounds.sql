WITH paused AS (
    SELECT *, objection_date - lag(objection_date) OVER (
        PARTITION BY series, invoice_no, patient_no ORDER BY objection_date
    ) AS pause
    FROM ${classify_items} WHERE objection_date IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 14) OVER (
        PARTITION BY series, invoice_no, patient_no ORDER BY objection_date
    ) AS round_no
    FROM paused
)
SELECT series, invoice_no, patient_no, round_no::INTEGER AS round_no,
       min(objection_date) AS first_date, max(objection_date) AS last_date, count(*) AS n_items,
       sum(amount) AS amount,
       CASE WHEN min(state) = max(state) THEN 'T' || min(state) ELSE 'T5' END AS round_category,
       (max(pause) FILTER (pause > 14))::INTEGER AS gap_days
FROM numbered
GROUP BY series, invoice_no, patient_no, numbered.round_no
