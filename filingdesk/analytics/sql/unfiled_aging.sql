SELECT entity,
       CASE WHEN age IS NULL THEN 'undated' WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30'
            WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' WHEN age <= 180 THEN '91-180'
            WHEN age <= 360 THEN '181-360' ELSE 'over 360' END AS age_band,
       count(*) AS n_items, count(DISTINCT (series, invoice_no, patient_no)) AS n_invoices,
       sum(amount) AS amount,
       coalesce(sum(amount) FILTER (account_no = 0), 0) AS amount_without_account
FROM (SELECT *, DATE '2024-12-31' - objection_date AS age FROM ${clean_items})
WHERE filing_date IS NULL
GROUP BY entity, age_band
