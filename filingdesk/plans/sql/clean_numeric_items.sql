SELECT source_file, source_row, fc_serie AS series, fc_docn AS invoice_no, gl_docn AS patient_no,
       fc_serie || fc_docn AS invoice_label, nom_terce AS entity,
       gl_fecha::DATE AS objection_date, fecha_gl::DATE AS response_date,
       CASE WHEN floor(fecha_rep) BETWEEN -693593 AND 2958465
            THEN DATE '1899-12-30' + floor(fecha_rep)::INTEGER END AS filing_date,
       coalesce(gr_docn, 0) AS account_no, estatus1 AS status,
       coalesce(try_cast(vr_glosa::VARCHAR AS DECIMAL(24, 6)), 0)::DECIMAL(24, 6) AS amount
FROM objections_numeric
WHERE estatus1 IN ('AI', 'C1', 'C2', 'C3', 'CO')
