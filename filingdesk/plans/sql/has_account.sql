SELECT source_file, source_row, account_no, account_no <> 0 AS has_account FROM ${clean_items}
