SELECT pattern, count(*) AS n_invoices, sum(n_items)::BIGINT AS n_items, sum(amount) AS amount,
       coalesce(sum(unfiled), 0) AS unfiled_amount,
       count(*) / sum(count(*)) OVER () AS invoice_share
FROM (
    SELECT array_to_string(list_sort(list(DISTINCT state)), '+') AS pattern, count(*) AS n_items,
           sum(amount) AS amount, sum(amount) FILTER (state IN (2, 3)) AS unfiled
    FROM ${classify_items}
    WHERE category = 'T5'
    GROUP BY series, invoice_no, patient_no
)
GROUP BY pattern
