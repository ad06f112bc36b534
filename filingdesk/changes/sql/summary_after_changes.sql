WITH raw AS ${merge_item_changes}, items AS ${accepted_rows}
SELECT * FROM ${summary_rows}
