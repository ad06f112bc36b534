SELECT entity, stage, count(*) AS n_items, avg(days) AS mean_days,
       list_sort(list(days))[(count(*) + 1) // 2] AS p50_days,
       list_sort(list(days))[(9 * count(*) + 9) // 10] AS p90_days, max(days) AS max_days
FROM (
    SELECT entity, unnest(['response', 'filing']) AS stage,
           unnest([response_date - objection_date, filing_date - response_date])::INTEGER AS days
    FROM ${clean_items}
)
WHERE days >= 0
GROUP BY entity, stage
