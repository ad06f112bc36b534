WITH invoices AS (
    SELECT *, concat_ws('+', if(series IS NULL, 'series', NULL),
                        if(invoice_no IS NULL, 'invoice_no', NULL),
                        if(patient_no IS NULL, 'patient_no', NULL)) AS missing_column
    FROM ${invoice_summary}
), complete AS (
    SELECT *, unnest(['series', 'invoice_no', 'patient_no']) AS ignored
    FROM invoices WHERE missing_column = ''
)
SELECT b.series, b.invoice_no, b.patient_no, b.missing_column, count(c.series) AS n_candidates,
       if(n_candidates = 1, min(c.series), NULL) AS match_series,
       if(n_candidates = 1, min(c.invoice_no), NULL) AS match_invoice_no,
       if(n_candidates = 1, min(c.patient_no), NULL) AS match_patient_no,
       if(n_candidates = 1, min(if(b.category = c.category, b.category, 'T5')), NULL)
           AS merged_category
FROM invoices b
LEFT JOIN complete c
    ON b.objection_date = c.objection_date
   AND b.series IS NOT DISTINCT FROM if(ignored = 'series', NULL, c.series)
   AND b.invoice_no IS NOT DISTINCT FROM if(ignored = 'invoice_no', NULL, c.invoice_no)
   AND b.patient_no IS NOT DISTINCT FROM if(ignored = 'patient_no', NULL, c.patient_no)
WHERE b.missing_column IN ('series', 'invoice_no', 'patient_no')
GROUP BY b.series, b.invoice_no, b.patient_no, b.missing_column
