-- The invoices with a positive unfiled amount.
SELECT series, invoice_no, patient_no, category,
       first(entity ORDER BY source_file, source_row) AS entity,
       count(*) FILTER (filing_date IS NULL) AS n_unfiled,
       sum(amount) FILTER (filing_date IS NULL) AS unfiled_amount
FROM ${classify_items}
GROUP BY series, invoice_no, patient_no, category
HAVING unfiled_amount > 0
