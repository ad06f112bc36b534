SELECT series, invoice_no, patient_no, row_number() OVER largest_first AS position, unfiled_amount,
       sum(unfiled_amount) OVER largest_first AS running_amount,
       running_amount::DOUBLE / (sum(unfiled_amount) OVER ())::DOUBLE AS running_share
FROM ${unfiled_invoices}
WINDOW largest_first AS (
    ORDER BY unfiled_amount DESC, series NULLS FIRST, invoice_no NULLS FIRST, patient_no NULLS FIRST
)
