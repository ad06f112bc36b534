SELECT count(*) AS total FROM (SELECT DISTINCT series, invoice_no, patient_no FROM ${clean_items})
