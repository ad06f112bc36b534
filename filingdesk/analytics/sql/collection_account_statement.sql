SELECT account_no, count(*) AS n_items,
       count(DISTINCT (series, invoice_no, patient_no)) AS n_invoices,
       count(DISTINCT entity) AS n_entities, sum(amount) AS amount,
       coalesce(sum(amount) FILTER (filing_date IS NULL), 0) AS unfiled_amount,
       min(filing_date) AS first_filing_date, max(filing_date) AS last_filing_date,
       CASE count(filing_date) WHEN count(*) THEN 'filed' WHEN 0 THEN 'unfiled'
            ELSE 'partial' END AS filing_status
FROM ${clean_items}
WHERE account_no <> 0
GROUP BY account_no
