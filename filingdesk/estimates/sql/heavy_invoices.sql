SELECT series, invoice_no, patient_no, count(*) AS approx_items,
       (sum(count(*)) OVER ())::BIGINT AS total_items
FROM ${clean_items}
GROUP BY series, invoice_no, patient_no
QUALIFY approx_items * 500 > total_items
