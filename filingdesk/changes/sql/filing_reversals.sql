WITH raw AS ${item_history},
versions AS (
    SELECT *, read_filed_at::DATE AS filing_date, coalesce(read_account_no, 0) AS account_no,
           coalesce(read_amount, 0) AS amount
    FROM ${text_readings}
)
SELECT later.change_id, later.valid_from AS changed_at, source_file, source_row,
       CASE WHEN later.filing_date IS NULL THEN 'unfiled'
            WHEN later.filing_date <> earlier.filing_date THEN 'refiled'
            WHEN later.account_no <> earlier.account_no THEN 'rebooked'
            WHEN later.amount <> earlier.amount THEN 'revalued' END AS reversal,
       earlier.filing_date AS old_filing_date, earlier.account_no AS old_account_no,
       earlier.amount AS old_amount, later.filing_date AS new_filing_date,
       later.account_no AS new_account_no, later.amount AS new_amount
FROM versions earlier JOIN versions later USING (source_file, source_row)
WHERE later.version_no = earlier.version_no + 1 AND earlier.filing_date IS NOT NULL
  AND reversal IS NOT NULL
