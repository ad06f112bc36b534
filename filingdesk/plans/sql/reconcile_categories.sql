SELECT *, total = classified AS balanced
FROM (
    SELECT *, ${count_invoices} AS total, (sum(n_invoices) OVER ())::BIGINT AS classified
    FROM ${category_counts}
)
