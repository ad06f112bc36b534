-- The text rows of `raw` as typed items, of any status.
SELECT source_file, source_row, fc_serie AS series, read_invoice_no AS invoice_no,
       read_patient_no AS patient_no, fc_serie || read_invoice_no AS invoice_label,
       nom_terce AS entity, gl_fecha::DATE AS objection_date, fecha_gl::DATE AS response_date,
       read_filed_at::DATE AS filing_date, coalesce(read_account_no, 0) AS account_no,
       estatus1 AS status, coalesce(read_amount, 0)::DECIMAL(24, 6) AS amount
FROM ${text_readings}
