-- Money is counted in millionths, so that whole-number division is exact.
WITH totals AS (
    SELECT source_file, source_row, series, invoice_no, patient_no, amount,
           sum(amount) OVER (ORDER BY source_file, source_row) AS running_amount
    FROM ${clean_items} WHERE amount > 0
)
SELECT *, ((((running_amount + 5000000) * 1000000)::HUGEINT // 10000000000000)
           - (((running_amount - amount + 5000000) * 1000000)::HUGEINT // 10000000000000)
          )::BIGINT AS n_points
FROM totals
WHERE n_points > 0
