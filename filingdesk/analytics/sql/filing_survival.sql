WITH waits AS (
    SELECT status, (filing_date <= DATE '2024-12-31') IS TRUE AS filed,
           (if(filed, filing_date, DATE '2024-12-31') - objection_date)::INTEGER AS n_days
    FROM ${clean_items}
    WHERE objection_date <= DATE '2024-12-31' AND (filing_date < objection_date) IS NOT TRUE
), at_risk AS (
    SELECT *, count(*) OVER (PARTITION BY status ORDER BY n_days DESC) AS n_at_risk FROM waits
)
SELECT status, n_days, n_at_risk, count(*) AS n_filed,
       product(1 - count(*) / n_at_risk) OVER (PARTITION BY status ORDER BY n_days) AS still_unfiled
FROM at_risk
WHERE filed
GROUP BY status, n_days, n_at_risk
