SELECT source_file, source_row, filing_date, filing_date IS NOT NULL AS has_filing_date
FROM ${clean_items}
