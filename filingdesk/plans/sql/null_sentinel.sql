SELECT source_file, source_row, filing_date,
       CASE WHEN NOT contains(filing_date, '  -   -') THEN filing_date END AS filing_text
FROM ${scan_items}
