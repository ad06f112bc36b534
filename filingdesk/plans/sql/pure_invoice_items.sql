SELECT * FROM ${clean_items}
QUALIFY bool_and(filing_date >= response_date)
        OVER (PARTITION BY series, invoice_no, patient_no) IS NOT FALSE
