WITH items AS ${clean_items}
SELECT * EXCLUDE (category, position) FROM ${report_rows}
