SELECT series, invoice_no, patient_no, amount FROM ${invoice_summary}
