WITH items AS (
    SELECT *, split_part(source_file, '/', 1) AS site
    FROM ${clean_items}
    WHERE objection_date <= DATE '2024-12-31'
), days AS (
    SELECT site, objection_date, objection_date + unnest(range(1, 200))::INTEGER AS deadline
    FROM (SELECT DISTINCT site, objection_date FROM items)
), deadlines AS (
    SELECT days.*
    FROM days ANTI JOIN public_holidays h ON h.site = days.site AND h.holiday_date = deadline
    WHERE isodow(deadline) <= 5
    QUALIFY row_number() OVER (PARTITION BY days.site, objection_date ORDER BY deadline) = 15
), due AS (
    SELECT site, amount,
           CASE WHEN response_date <= DATE '2024-12-31'
                THEN if(response_date > deadline, 'late', 'on time')
                ELSE if(DATE '2024-12-31' > deadline, 'overdue', 'open') END AS outcome
    FROM items JOIN deadlines USING (site, objection_date)
)
SELECT site, count(*) FILTER (outcome = 'on time') AS n_on_time,
       count(*) FILTER (outcome = 'late') AS n_late, count(*) FILTER (outcome = 'open') AS n_open,
       count(*) FILTER (outcome = 'overdue') AS n_overdue,
       coalesce(sum(amount) FILTER (outcome = 'late'), 0) AS late_amount,
       coalesce(sum(amount) FILTER (outcome = 'overdue'), 0) AS overdue_amount
FROM due
GROUP BY site
