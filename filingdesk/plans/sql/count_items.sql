SELECT series, invoice_no, patient_no, n_items FROM ${invoice_summary}
