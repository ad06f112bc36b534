-- The typed items of `raw` that have an accepted status.
SELECT * FROM ${parsed_rows} WHERE status IN ('AI', 'C1', 'C2', 'C3', 'CO')
