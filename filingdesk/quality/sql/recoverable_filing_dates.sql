WITH reread AS (
    SELECT *, regexp_replace(fecha_rep, '^[\s\v]+|[\s\v]+$', '', 'g') AS text,
           CASE WHEN filing_date IS NOT NULL THEN NULL
                WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d([ T]|$)') AND text[:4] <> '0000'
                     THEN try_strptime(text[:10], '%Y-%m-%d')::DATE
                WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') AND text[7:] <> '0000'
                     THEN try_strptime(text, '%d/%m/%Y')::DATE
                WHEN regexp_full_match(text, '\d{5}') THEN DATE '1899-12-30' + text::INTEGER
           END AS recovered_date,
           CASE WHEN recovered_date IS NULL THEN state WHEN state = 2 THEN 1 ELSE 4 END AS new_state
    FROM ${classify_items} JOIN objections USING (source_file, source_row)
)
SELECT source_file, source_row, series, invoice_no, patient_no, fecha_rep, recovered_date, category,
       CASE WHEN min(new_state) OVER invoice = max(new_state) OVER invoice THEN 'T' || new_state
            ELSE 'T5' END AS new_category
FROM reread
WINDOW invoice AS (PARTITION BY series, invoice_no, patient_no)
QUALIFY recovered_date IS NOT NULL
