SELECT source_file, source_row, objection_date, response_date,
       objection_date::DATE AS shown_objection_date, response_date::DATE AS shown_response_date
FROM ${scan_items}
