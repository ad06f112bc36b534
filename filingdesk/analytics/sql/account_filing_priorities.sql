WITH waiting AS (
    SELECT any_value(account_no) FILTER (state = 2) AS account, sum(amount) AS total,
           sum(amount) FILTER (state = 2) AS unfiled,
           min(objection_date) FILTER (state = 2) AS since
    FROM ${classify_items}
    GROUP BY series, invoice_no, patient_no
    HAVING max(state) = 2 AND count(DISTINCT account_no) FILTER (state = 2) = 1
)
SELECT row_number() OVER (ORDER BY sum(total) DESC, account) AS position, account AS account_no,
       count(*) AS n_invoices, sum(total) AS amount, sum(unfiled) AS unfiled_amount,
       min(since) AS waiting_since
FROM waiting
GROUP BY account
