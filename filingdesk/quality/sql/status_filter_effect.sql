WITH raw AS (FROM objections), items AS ${parsed_rows},
invoices AS (
    SELECT CASE count(DISTINCT state) FILTER (accepted)
                WHEN 0 THEN 'none' WHEN 1 THEN 'T' || min(state) FILTER (accepted)
                ELSE 'T5' END AS filtered_category,
           category AS unfiltered_category, count(*) FILTER (NOT accepted) AS n_rejected,
           sum(amount) FILTER (NOT accepted) AS rejected
    FROM (SELECT *, (status IN ('AI', 'C1', 'C2', 'C3', 'CO')) IS TRUE AS accepted
          FROM ${classified_rows})
    GROUP BY series, invoice_no, patient_no, category
)
SELECT filtered_category AS category, unfiltered_category, count(*) AS n_invoices,
       sum(n_rejected)::BIGINT AS n_rejected_items, coalesce(sum(rejected), 0) AS rejected_amount
FROM invoices
GROUP BY filtered_category, unfiltered_category
