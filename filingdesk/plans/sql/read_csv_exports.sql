WITH split AS (
    SELECT source_file, source_row, line,
           source_row = min(source_row) OVER (PARTITION BY source_file) AS is_header,
           if(is_header AND starts_with(line, chr(65279)), line[2:], line) AS text,
           CASE WHEN regexp_full_match(text || ';', '(("([^"]|"")*"|[^";]*);)+') THEN
               list_transform(
                   regexp_extract_all(text || ';', '("(?:[^"]|"")*"|[^";]*);', 1),
                   lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field))
           END AS fields
    FROM objection_csv_lines
), judged AS (
    SELECT source_file, body.source_row, header.fields AS titles,
           CASE WHEN list_has_all(header.fields, [
                         'gl_fecha', 'fc_serie', 'fc_docn', 'gl_docn', 'nom_terce', 'vr_glosa',
                         'estatus1', 'fecha_gl', 'gr_docn', 'fecha_rep']) IS NOT TRUE
                     THEN 'bad_header'
                WHEN body.line = '' THEN 'blank'
                WHEN len(body.fields) IS DISTINCT FROM len(header.fields) THEN 'malformed'
                WHEN body.fields = header.fields THEN 'repeated_header'
                ELSE 'ok' END AS verdict,
           CASE WHEN verdict = 'ok'
                THEN list_transform(body.fields, lambda field: nullif(field, '')) END AS cells
    FROM split body JOIN split header USING (source_file)
    WHERE header.is_header AND NOT body.is_header
)
SELECT source_file, source_row, verdict,
       cells[list_position(titles, 'gl_fecha')] AS gl_fecha,
       cells[list_position(titles, 'fc_serie')] AS fc_serie,
       cells[list_position(titles, 'fc_docn')] AS fc_docn,
       cells[list_position(titles, 'gl_docn')] AS gl_docn,
       cells[list_position(titles, 'nom_terce')] AS nom_terce,
       cells[list_position(titles, 'vr_glosa')] AS vr_glosa,
       cells[list_position(titles, 'estatus1')] AS estatus1,
       cells[list_position(titles, 'fecha_gl')] AS fecha_gl,
       cells[list_position(titles, 'gr_docn')] AS gr_docn,
       cells[list_position(titles, 'fecha_rep')] AS fecha_rep
FROM judged
