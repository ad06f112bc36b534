WITH cells AS (
    SELECT series, invoice_no, patient_no, source_file, source_row,
           unnest(['entity', 'objection_date', 'response_date', 'filing_date']) AS field,
           unnest([entity, objection_date::VARCHAR, response_date::VARCHAR, filing_date::VARCHAR])
               AS value
    FROM ${clean_items}
), compared AS (
    SELECT *, first_value(value) OVER (
        PARTITION BY series, invoice_no, patient_no, field ORDER BY source_file, source_row
    ) AS shown
    FROM cells
)
SELECT series, invoice_no, patient_no, field, count(DISTINCT [value]) AS n_values,
       count(*) AS n_items, count(*) FILTER (value IS DISTINCT FROM shown) AS n_differing,
       count(shown) = 0 AS shown_null
FROM compared
GROUP BY series, invoice_no, patient_no, field
HAVING n_values > 1
