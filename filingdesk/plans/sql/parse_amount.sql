WITH raw AS (FROM objections)
SELECT source_file, source_row, vr_glosa AS amount,
       coalesce(read_amount, 0)::DECIMAL(24, 6) AS parsed_amount
FROM ${text_readings}
