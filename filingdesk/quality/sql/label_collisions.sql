SELECT invoice_label, count(*) AS n_invoices, count(DISTINCT (series, invoice_no)) AS n_numbers,
       count(DISTINCT patient_no) AS n_patients,
       string_agg(DISTINCT category, ',' ORDER BY category) AS categories, sum(amount) AS amount
FROM ${invoice_summary}
WHERE invoice_label IS NOT NULL
GROUP BY invoice_label
HAVING count(*) > 1
