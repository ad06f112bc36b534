WITH invoices AS (
    SELECT entity, series, year(objection_date)::INTEGER AS objection_year,
           category = 'T5' AS mixed, count(*) OVER () AS n_all,
           count(*) FILTER (category = 'T5') OVER () AS mixed_all
    FROM ${invoice_summary} WHERE n_items > 1
)
SELECT concat_ws('+', if(grouping(entity) = 0, 'entity', NULL),
                 if(grouping(series) = 0, 'series', NULL),
                 if(grouping(objection_year) = 0, 'objection_year', NULL)) AS grouped_by,
       entity, series, objection_year, count(*) AS n_invoices, count(*) FILTER (mixed) AS n_mixed,
       n_mixed * min(n_all) / (n_invoices * min(mixed_all)) AS lift
FROM invoices
GROUP BY CUBE (entity, series, objection_year)
HAVING grouped_by <> '' AND n_invoices >= 20 AND n_mixed > 0
   AND 2 * n_mixed * min(n_all) >= 3 * n_invoices * min(mixed_all)
