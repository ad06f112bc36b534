SELECT report_year, category, count(*) AS n_invoices, sum(n_items)::BIGINT AS n_items,
       sum(amount) AS amount
FROM (
    SELECT year(objection_date)::INTEGER AS report_year, count(*) AS n_items, sum(amount) AS amount,
           CASE WHEN min(state) = max(state) THEN 'T' || min(state) ELSE 'T5' END AS category
    FROM ${classify_items}
    GROUP BY report_year, series, invoice_no, patient_no
)
GROUP BY report_year, category
