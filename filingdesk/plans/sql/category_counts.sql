SELECT category, label, count(n_items) AS n_invoices
FROM ${category_names} LEFT JOIN ${invoice_summary} USING (category)
GROUP BY category, label
