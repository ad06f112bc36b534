WITH raw AS (FROM objections)
SELECT * FROM ${accepted_rows}
