WITH items AS ${clean_items}, report AS ${report_rows},
pure AS (FROM report WHERE category <> 'T5')
SELECT * EXCLUDE (source_file, source_row) REPLACE (
    row_number() OVER (
        PARTITION BY category
        ORDER BY series NULLS FIRST, invoice_no NULLS FIRST, patient_no NULLS FIRST,
                 row_type DESC, source_file, source_row
    ) AS position)
FROM (
    FROM pure
    UNION ALL
    SELECT * REPLACE ('T5' AS category)
    FROM report ANTI JOIN pure USING (series, invoice_no, patient_no)
)
