WITH raw AS (FROM objections),
reread AS (
    SELECT *,
           nullif(translate(regexp_replace(fc_serie, '^[\s\v]+|[\s\v]+$', '', 'g'),
                            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                  fc_serie) AS series,
           nullif(nullif(upper(regexp_extract(estatus1,
                                              '^[\s\v]*([Aa][Ii]|[Cc][123Oo])[\s\v]*$', 1)), ''),
                  estatus1) AS status,
           regexp_replace(vr_glosa, '[^-\d,]', '', 'g') AS digits,
           CASE WHEN regexp_full_match(
                         vr_glosa, '[\s\v]*(\$ ?)?-?[1-9]\d{0,2}(\.\d{3}){0,5}(,\d{1,2})?[\s\v]*')
                 AND try_cast(replace(digits, ',', '.') AS DECIMAL(24, 6))
                     <> coalesce(read_amount, 0)
                THEN digits END AS amount,
           regexp_replace(fecha_rep, '^[\s\v]+|[\s\v]+$', '', 'g') AS text,
           CASE WHEN read_filed_at IS NOT NULL THEN NULL
                WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d([ T]|$)') AND text[:4] <> '0000'
                     THEN try_strptime(text[:10], '%Y-%m-%d')::DATE
                WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') AND text[7:] <> '0000'
                     THEN try_strptime(text, '%d/%m/%Y')::DATE
                WHEN regexp_full_match(text, '\d{5}') THEN DATE '1899-12-30' + text::INTEGER
           END || ' 00:00:00' AS filing_date
    FROM ${text_readings}
)
SELECT source_file, source_row, gl_fecha, coalesce(series, fc_serie) AS fc_serie, fc_docn, gl_docn,
       nom_terce, coalesce(amount, vr_glosa) AS vr_glosa, coalesce(status, estatus1) AS estatus1,
       fecha_gl, gr_docn, coalesce(filing_date, fecha_rep) AS fecha_rep,
       concat_ws(',', if(series IS NULL, NULL, 'series'), if(amount IS NULL, NULL, 'amount'),
                 if(status IS NULL, NULL, 'status'),
                 if(filing_date IS NULL, NULL, 'filing_date')) AS repairs
FROM reread
