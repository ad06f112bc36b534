SELECT count(*) > 0 AS has_rows, count(*) AS n_items FROM ${clean_items}
