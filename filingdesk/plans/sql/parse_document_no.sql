WITH raw AS (FROM objections)
SELECT source_file, source_row, fc_docn AS invoice_no, gl_docn AS patient_no,
       read_invoice_no AS parsed_invoice_no, read_patient_no AS parsed_patient_no
FROM ${text_readings}
