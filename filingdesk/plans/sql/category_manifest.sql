SELECT category, sheet_name,
       count(*) FILTER (row_type = 'Resumen Factura') AS n_summary_rows,
       count(*) FILTER (row_type = 'Detalle Ítem') AS n_detail_rows,
       count(*) FILTER (account_no = 0) AS n_blank_accounts,
       sum(amount) FILTER (row_type = 'Resumen Factura') AS summary_amount,
       sum(amount) FILTER (row_type = 'Detalle Ítem') AS detail_amount
FROM ${filing_report} JOIN ${category_names} USING (category)
GROUP BY category, sheet_name
