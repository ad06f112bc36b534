WITH residue AS ${residual_items}
SELECT count(*) FILTER (category = 'T1') AS invoices_t1,
       count(*) FILTER (category = 'T2') AS invoices_t2,
       count(*) FILTER (category = 'T3') AS invoices_t3,
       count(*) FILTER (category = 'T4') AS invoices_t4,
       (SELECT count(DISTINCT (series, invoice_no, patient_no)) FROM residue) AS invoices_t5,
       count(*) AS total,
       count(*) FILTER (category <> 'T5')
           + (SELECT count(DISTINCT (series, invoice_no, patient_no)) FROM residue) AS classified,
       (SELECT count(*) = 0 FROM residue WHERE NOT mixed) AS balanced,
       (SELECT count(DISTINCT (series, invoice_no, patient_no)) FROM residue WHERE NOT mixed)
           AS n_double_counted,
       (SELECT coalesce(sum(amount), 0) FROM residue WHERE NOT mixed) AS double_counted_amount
FROM ${invoice_summary}
