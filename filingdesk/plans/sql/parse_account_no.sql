WITH raw AS (FROM objections)
SELECT source_file, source_row, gr_docn AS account_no,
       coalesce(read_account_no, 0) AS parsed_account_no
FROM ${text_readings}
