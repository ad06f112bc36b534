SELECT source_file, source_row, serie AS series,
       try_cast(trunc(nro_factura) AS BIGINT) AS invoice_no,
       try_cast(trunc(nro_paciente) AS BIGINT) AS patient_no,
       serie || invoice_no AS invoice_label, tercero AS entity, f_objecion AS objection_date,
       CASE WHEN f_respuesta BETWEEN -693593 AND 2958465
            THEN DATE '1899-12-30' + f_respuesta END AS response_date,
       f_radicado::DATE AS filing_date,
       coalesce(try_cast(trunc(nro_cuenta) AS BIGINT), 0) AS account_no, estado AS status,
       coalesce(try_cast(valor AS DECIMAL(24, 6)), 0)::DECIMAL(24, 6) AS amount, observacion
FROM objections_legacy
WHERE estado IN ('AI', 'C1', 'C2', 'C3', 'CO')
