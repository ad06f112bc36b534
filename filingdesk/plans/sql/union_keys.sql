SELECT series, invoice_no, patient_no FROM ${classify_items} WHERE category <> 'T5'
