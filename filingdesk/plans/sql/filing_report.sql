WITH items AS ${clean_items}
SELECT * EXCLUDE (source_file, source_row) FROM ${report_rows}
