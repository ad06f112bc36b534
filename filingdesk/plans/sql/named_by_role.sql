-- The rows of `raw` with the export's columns named by role.
SELECT source_file, source_row, gl_fecha AS objection_date, fc_serie AS series,
       fc_docn AS invoice_no, gl_docn AS patient_no, nom_terce AS entity, vr_glosa AS amount,
       estatus1 AS status, fecha_gl AS response_date, gr_docn AS account_no,
       fecha_rep AS filing_date
FROM raw
