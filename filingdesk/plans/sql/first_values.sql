SELECT series, invoice_no, patient_no, invoice_label, entity, objection_date, response_date,
       filing_date
FROM ${invoice_summary}
