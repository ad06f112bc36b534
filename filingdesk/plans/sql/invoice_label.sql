SELECT source_file, source_row, series, invoice_no, invoice_label FROM ${clean_items}
