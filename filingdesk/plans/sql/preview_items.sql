SELECT (row_number() OVER (ORDER BY source_file, source_row))::INTEGER AS position,
       source_file, source_row, objection_date, response_date, filing_date
FROM ${clean_items}
QUALIFY position <= 5
