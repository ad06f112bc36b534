SELECT category, position, coalesce(COLUMNS(* EXCLUDE (category, position))::VARCHAR, '')
FROM (
    SELECT * REPLACE (
        strftime(objection_date, '%d/%m/%y') AS objection_date,
        strftime(response_date, '%d/%m/%y') AS response_date,
        strftime(filing_date, '%d/%m/%y') AS filing_date,
        nullif(account_no, 0) AS account_no,
        if(round(amount) < 0, '-$ ', '$ ') || format('{:,}', abs(round(amount))::HUGEINT) AS amount
    )
    FROM ${filing_report}
)
