SELECT source_file, source_row, series, invoice_no, patient_no, amount,
       row_number() OVER copies AS copy_no, count(*) OVER copies AS n_copies,
       first_value(source_file) OVER copies AS first_file,
       first_value(source_row) OVER copies AS first_row
FROM ${clean_items}
WINDOW copies AS (
    PARTITION BY series, invoice_no, patient_no, entity, objection_date, response_date,
                 filing_date, account_no, status, amount
    ORDER BY source_file, source_row
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY copy_no > 1
