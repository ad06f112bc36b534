WITH items AS ${clean_items}
SELECT * FROM ${classified_rows}
