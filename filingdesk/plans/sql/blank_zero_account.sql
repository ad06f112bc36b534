SELECT source_file, source_row, account_no, nullif(account_no, 0) AS shown FROM ${clean_items}
