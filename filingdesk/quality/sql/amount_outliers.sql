WITH positive AS (FROM ${clean_items} WHERE amount > 0 AND entity IS NOT NULL),
quartiles AS (
    SELECT entity, list_sort(list(amount))[(count(*) + 3) // 4] AS lower_quartile,
           list_sort(list(amount))[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM positive GROUP BY entity HAVING count(*) >= 20
)
SELECT source_file, source_row, entity, amount, lower_quartile, upper_quartile,
       (upper_quartile + 3 * (upper_quartile - lower_quartile))::DECIMAL(38, 6) AS fence
FROM positive JOIN quartiles USING (entity)
WHERE amount > fence
