-- One row per invoice of `items`.
SELECT series, invoice_no, patient_no, category,
       first(invoice_label ORDER BY source_file, source_row) AS invoice_label,
       first(entity ORDER BY source_file, source_row) AS entity,
       first(objection_date ORDER BY source_file, source_row) AS objection_date,
       first(response_date ORDER BY source_file, source_row) AS response_date,
       first(filing_date ORDER BY source_file, source_row) AS filing_date,
       sum(amount) AS amount, count(*) AS n_items,
       count(*) FILTER (state = 1) AS n_t1, count(*) FILTER (state = 2) AS n_t2,
       count(*) FILTER (state = 3) AS n_t3, count(*) FILTER (state = 4) AS n_t4
FROM ${classified_rows}
GROUP BY series, invoice_no, patient_no, category
