SELECT entity,
       count(*) FILTER (category = 'T1') AS invoices_t1,
       count(*) FILTER (category = 'T2') AS invoices_t2,
       count(*) FILTER (category = 'T3') AS invoices_t3,
       count(*) FILTER (category = 'T4') AS invoices_t4,
       count(*) FILTER (category = 'T5') AS invoices_t5,
       coalesce(sum(amount) FILTER (category = 'T1'), 0) AS amount_t1,
       coalesce(sum(amount) FILTER (category = 'T2'), 0) AS amount_t2,
       coalesce(sum(amount) FILTER (category = 'T3'), 0) AS amount_t3,
       coalesce(sum(amount) FILTER (category = 'T4'), 0) AS amount_t4,
       coalesce(sum(amount) FILTER (category = 'T5'), 0) AS amount_t5,
       count(*) AS n_invoices, invoices_t1 / n_invoices AS filed_share
FROM ${invoice_summary}
GROUP BY entity
