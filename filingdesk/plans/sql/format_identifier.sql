SELECT source_file, source_row,
       coalesce(invoice_no::VARCHAR, '') AS shown_invoice_no,
       coalesce(patient_no::VARCHAR, '') AS shown_patient_no,
       coalesce(nullif(account_no, 0)::VARCHAR, '') AS shown_account_no
FROM ${clean_items}
