WITH raw AS (FROM objections)
SELECT source_file, source_row, fecha_rep AS filing_date, read_filed_at AS filed_at
FROM ${text_readings}
