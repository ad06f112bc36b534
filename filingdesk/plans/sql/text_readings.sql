-- The text rows of `raw`, each with what its values read as. Null means unreadable.
SELECT *,
       CASE WHEN regexp_full_match(replace(fc_docn, '.', ''), '[\s\v]*[+-]?\d+[\s\v]*')
            THEN try_cast(replace(fc_docn, '.', '') AS BIGINT) END AS read_invoice_no,
       CASE WHEN regexp_full_match(replace(gl_docn, '.', ''), '[\s\v]*[+-]?\d+[\s\v]*')
            THEN try_cast(replace(gl_docn, '.', '') AS BIGINT) END AS read_patient_no,
       CASE WHEN regexp_full_match(replace(gr_docn, '.', ''), '[\s\v]*[+-]?\d+[\s\v]*')
            THEN try_cast(replace(gr_docn, '.', '') AS BIGINT) END AS read_account_no,
       CASE WHEN regexp_full_match(vr_glosa,
                                   '[\s\v]*[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?[\s\v]*')
            THEN try_cast(replace(vr_glosa, ',', '.') AS DECIMAL(24, 6)) END AS read_amount,
       CASE WHEN regexp_full_match(fecha_rep, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
             AND NOT starts_with(fecha_rep, '0000')
            THEN try_strptime(fecha_rep, '%Y-%m-%d %H:%M:%S') END AS read_filed_at
FROM raw
