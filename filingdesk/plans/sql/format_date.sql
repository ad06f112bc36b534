SELECT source_file, source_row,
       strftime(objection_date, '%d/%m/%y') AS shown_objection_date,
       strftime(response_date, '%d/%m/%y') AS shown_response_date,
       strftime(filing_date, '%d/%m/%y') AS shown_filing_date
FROM ${clean_items}
