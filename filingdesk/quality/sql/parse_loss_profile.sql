WITH raw AS (FROM objections WHERE estatus1 IN ('AI', 'C1', 'C2', 'C3', 'CO')),
cells AS (
    SELECT source_file, source_row,
           unnest(['fc_docn', 'gl_docn', 'vr_glosa', 'gr_docn', 'fecha_rep']) AS column_name,
           unnest([fc_docn, gl_docn, vr_glosa, gr_docn, fecha_rep]) AS text,
           unnest([read_invoice_no IS NULL, read_patient_no IS NULL, read_amount IS NULL,
                   read_account_no IS NULL, read_filed_at IS NULL]) AS unread
    FROM ${text_readings}
), outcomes AS (
    SELECT *, CASE WHEN text IS NULL THEN 'null'
                   WHEN regexp_full_match(text, '[\s\v]*')
                     OR column_name = 'fecha_rep' AND contains(text, '  -   -') THEN 'blank'
                   WHEN unread THEN 'lost'
                   ELSE 'read' END AS outcome
    FROM cells
)
SELECT source_file, column_name,
       count(*) FILTER (outcome = 'null') AS n_null, count(*) FILTER (outcome = 'blank') AS n_blank,
       count(*) FILTER (outcome = 'read') AS n_read, count(*) FILTER (outcome = 'lost') AS n_lost,
       n_lost / count(*) AS lost_share, min(source_row) FILTER (outcome = 'lost') AS first_lost_row
FROM outcomes
GROUP BY source_file, column_name
