SELECT level, if(level <> 'all', year(objection_date), NULL)::INTEGER AS objection_year,
       if(level = 'month', month(objection_date), NULL)::INTEGER AS objection_month,
       counted_under AS category, count(*) AS n_invoices, sum(n_items)::BIGINT AS n_items,
       sum(amount) AS amount, count(DISTINCT entity) AS n_entities
FROM (
    SELECT *, unnest(['month', 'year', 'all']) AS level
    FROM (SELECT * EXCLUDE (category), unnest([category, 'ALL']) AS counted_under
          FROM ${invoice_summary})
)
GROUP BY ALL
