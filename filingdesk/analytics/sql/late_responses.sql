WITH due AS (
    SELECT *,
           [objection_date + n::INTEGER FOR n IN range(1, 30)
            IF isodow(objection_date + n::INTEGER) <= 5][15] AS deadline,
           CASE WHEN response_date <= DATE '2024-12-31'
                THEN if(response_date > deadline, 'late', 'on time')
                ELSE if(DATE '2024-12-31' > deadline, 'overdue', 'open') END AS outcome
    FROM ${clean_items}
    WHERE objection_date <= DATE '2024-12-31'
)
SELECT entity, count(*) FILTER (outcome = 'on time') AS n_on_time,
       count(*) FILTER (outcome = 'late') AS n_late, count(*) FILTER (outcome = 'open') AS n_open,
       count(*) FILTER (outcome = 'overdue') AS n_overdue,
       coalesce(sum(amount) FILTER (outcome = 'late'), 0) AS late_amount,
       coalesce(sum(amount) FILTER (outcome = 'overdue'), 0) AS overdue_amount
FROM due
GROUP BY entity
