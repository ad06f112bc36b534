WITH raw AS (FROM objections ANTI JOIN ${clean_items} USING (source_file, source_row))
SELECT status, count(*) AS n_rows, count(DISTINCT source_file) AS n_files, sum(amount) AS amount,
       nullif(upper(regexp_extract(status, '^[\s\v]*([Aa][Ii]|[Cc][123Oo])[\s\v]*$', 1)), '')
           AS likely_status
FROM ${parsed_rows}
GROUP BY status
