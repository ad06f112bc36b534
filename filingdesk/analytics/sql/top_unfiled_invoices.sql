SELECT entity,
       (row_number() OVER (
           PARTITION BY entity
           ORDER BY unfiled_amount DESC, series NULLS FIRST, invoice_no NULLS FIRST,
                    patient_no NULLS FIRST
       ))::INTEGER AS position,
       series, invoice_no, patient_no, category, n_unfiled, unfiled_amount
FROM ${unfiled_invoices}
QUALIFY position <= 10
