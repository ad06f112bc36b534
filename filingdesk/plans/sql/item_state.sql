SELECT source_file, source_row, account_no, filing_date, state FROM ${classify_items}
