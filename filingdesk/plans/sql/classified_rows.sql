-- The rows of `items` with their state and their invoice's category.
SELECT *,
       CASE WHEN min(state) OVER invoice = max(state) OVER invoice THEN 'T' || state
            ELSE 'T5' END AS category
FROM (
    SELECT *,
           CASE WHEN account_no <> 0 AND filing_date IS NOT NULL THEN 1
                WHEN account_no <> 0 THEN 2
                WHEN filing_date IS NULL THEN 3
                ELSE 4 END AS state
    FROM items
)
WINDOW invoice AS (PARTITION BY series, invoice_no, patient_no)
