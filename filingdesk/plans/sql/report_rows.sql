-- The report of `items`, in which each detail row also names its item.
SELECT category,
       row_number() OVER (
           PARTITION BY category
           ORDER BY series NULLS FIRST, invoice_no NULLS FIRST, patient_no NULLS FIRST,
                    row_type DESC, source_file, source_row
       ) AS position,
       series, invoice_no, invoice_label, patient_no, entity, objection_date, response_date,
       filing_date, account_no, status, amount, row_type, n_items, n_t1, n_t2, n_t3, n_t4,
       source_file, source_row
FROM (
    SELECT *, 'Resumen Factura' AS row_type FROM ${summary_rows}
    UNION ALL BY NAME
    SELECT *, 'Detalle Ítem' AS row_type FROM ${classified_rows}
)
