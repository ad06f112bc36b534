SELECT series, invoice_no, patient_no FROM ${clean_items}
