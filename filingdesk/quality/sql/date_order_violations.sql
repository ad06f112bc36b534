SELECT * FROM (
    SELECT source_file, source_row,
           unnest(['response_before_objection', 'filing_before_objection',
                   'filing_before_response', 'future_date']) AS rule,
           unnest([objection_date - response_date, objection_date - filing_date,
                   response_date - filing_date,
                   greatest(objection_date, response_date, filing_date) - DATE '2024-12-31'
                  ])::INTEGER AS days_off
    FROM ${clean_items}
)
WHERE days_off > 0
