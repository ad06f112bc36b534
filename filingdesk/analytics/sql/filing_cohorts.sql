SELECT date_trunc('month', started)::DATE AS cohort, count(*) AS n_invoices, sum(amount) AS amount,
       count(days) AS n_complete,
       count(*) FILTER (days <= 30) AS within_30, count(*) FILTER (days <= 60) AS within_60,
       count(*) FILTER (days <= 90) AS within_90, count(*) FILTER (days <= 180) AS within_180
FROM (
    SELECT min(objection_date) AS started, sum(amount) AS amount,
           if(count(filing_date) = count(*), greatest(max(filing_date) - started, 0), NULL) AS days
    FROM ${clean_items}
    GROUP BY series, invoice_no, patient_no
)
WHERE started IS NOT NULL
GROUP BY cohort
