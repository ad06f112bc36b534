WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY series, invoice_no, patient_no, state) AS n_alike
    FROM ${classify_items} WHERE category = 'T5'
), marked AS (
    SELECT *, first_value(state) OVER (
                  PARTITION BY series, invoice_no, patient_no ORDER BY n_alike DESC, state
              ) AS usual_state,
           if(state = usual_state, struct_pack(source_file, source_row, account_no, filing_date),
              NULL) AS regular
    FROM counted
), modelled AS (
    SELECT *, coalesce(
        last_value(regular IGNORE NULLS) OVER (invoice ROWS UNBOUNDED PRECEDING),
        first_value(regular IGNORE NULLS)
            OVER (invoice ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    ) AS model
    FROM marked
    WINDOW invoice AS (PARTITION BY series, invoice_no, patient_no ORDER BY source_file, source_row)
)
SELECT source_file, source_row, series, invoice_no, patient_no, state, usual_state, amount,
       model.source_file AS model_file, model.source_row AS model_row,
       model.account_no AS model_account_no, model.filing_date AS model_filing_date
FROM modelled
WHERE state <> usual_state
