SELECT source_file, source_row, objection_date, response_date, filing_date FROM ${clean_items}
