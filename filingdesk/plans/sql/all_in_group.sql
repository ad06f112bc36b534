SELECT source_file, source_row, series, invoice_no, patient_no, category = 'T1' AS all_filed
FROM ${classify_items}
