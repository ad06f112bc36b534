WITH invoices AS (
    SELECT output, if(output = 'yearly', year(objection_date)::INTEGER, NULL) AS report_year,
           CASE WHEN min(state) = max(state) THEN 'T' || min(state) ELSE 'T5' END AS own_category
    FROM ${classify_items}, unnest(['folders', 'csv', 'workbooks', 'yearly']) outputs (output)
    GROUP BY output, report_year, series, invoice_no, patient_no
)
SELECT output, report_year, category, label,
       count(*) FILTER (own_category = category) AS n_invoices, count(*) AS total,
       count(*) AS classified, true AS balanced,
       count(*) FILTER (own_category = category) AS n_published
FROM invoices, ${category_names}
GROUP BY output, report_year, category, label
