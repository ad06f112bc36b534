SELECT coalesce(o.series, n.series) AS series, coalesce(o.invoice_no, n.invoice_no) AS invoice_no,
       coalesce(o.patient_no, n.patient_no) AS patient_no,
       CASE WHEN o.category IS NULL THEN 'added'
            WHEN n.category IS NULL THEN 'removed'
            WHEN o.category <> n.category THEN 'reclassified'
            ELSE 'revalued' END AS difference,
       o.category AS old_category, n.category AS new_category,
       o.n_items AS old_n_items, n.n_items AS new_n_items,
       o.amount AS old_amount, n.amount AS new_amount
FROM ${invoice_summary} o
FULL JOIN ${summary_after_changes} n
    ON o.series IS NOT DISTINCT FROM n.series
   AND o.invoice_no IS NOT DISTINCT FROM n.invoice_no
   AND o.patient_no IS NOT DISTINCT FROM n.patient_no
WHERE o.category IS DISTINCT FROM n.category OR o.n_items <> n.n_items OR o.amount <> n.amount
