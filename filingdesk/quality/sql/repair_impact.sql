WITH exported AS (
    SELECT category, count(*) AS invoices, sum(n_items)::BIGINT AS n_items, sum(amount) AS amount
    FROM ${invoice_summary}
    GROUP BY category
), repaired AS (
    WITH raw AS ${repair_items}, items AS ${accepted_rows}
    SELECT category, count(*) AS invoices, sum(n_items)::BIGINT AS n_items, sum(amount) AS amount
    FROM ${summary_rows}
    GROUP BY category
)
SELECT category,
       coalesce(exported.invoices, 0) AS exported_invoices,
       coalesce(exported.n_items, 0) AS exported_items,
       coalesce(exported.amount, 0) AS exported_amount,
       coalesce(repaired.invoices, 0) AS repaired_invoices,
       coalesce(repaired.n_items, 0) AS repaired_items,
       coalesce(repaired.amount, 0) AS repaired_amount
FROM exported FULL JOIN repaired USING (category)
