SELECT series, invoice_no, patient_no, source_file, count(*) AS n_items, sum(amount) AS amount,
       CASE WHEN min(state) = max(state) THEN 'T' || min(state) ELSE 'T5' END AS file_category,
       category, count(*) OVER (PARTITION BY series, invoice_no, patient_no) AS n_files,
       file_category <> category AS misleading
FROM ${classify_items}
GROUP BY series, invoice_no, patient_no, source_file, category
QUALIFY n_files > 1
