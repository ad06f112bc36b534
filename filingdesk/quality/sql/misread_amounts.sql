SELECT *, (intended_amount - amount)::DECIMAL(38, 6) AS difference
FROM (
    SELECT source_file, source_row, vr_glosa, amount,
           try_cast(replace(regexp_replace(vr_glosa, '[^-\d,]', '', 'g'), ',', '.')
                    AS DECIMAL(24, 6)) AS intended_amount
    FROM ${clean_items} JOIN objections USING (source_file, source_row)
    WHERE regexp_full_match(vr_glosa,
                            '[\s\v]*(\$ ?)?-?[1-9]\d{0,2}(\.\d{3}){0,5}(,\d{1,2})?[\s\v]*')
)
WHERE intended_amount <> amount
