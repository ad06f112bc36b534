-- Blanking the patient takes it out of the key. Detail rows then get their own back.
WITH chosen AS (FROM ${clean_items} WHERE status IN ('C1', 'C2', 'C3')),
     items AS (SELECT * REPLACE (NULL::BIGINT AS patient_no) FROM chosen)
SELECT report.* EXCLUDE (source_file, source_row) REPLACE (chosen.patient_no AS patient_no)
FROM ${report_rows} report LEFT JOIN chosen USING (source_file, source_row)
