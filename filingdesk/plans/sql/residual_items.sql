WITH items AS ${classify_items}
SELECT * EXCLUDE (state, category), category = 'T5' AS mixed
FROM items
ANTI JOIN (FROM items WHERE category <> 'T5') claimed USING (series, invoice_no, patient_no)
