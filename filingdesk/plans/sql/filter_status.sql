SELECT * FROM ${scan_items} WHERE status IN ('AI', 'C1', 'C2', 'C3', 'CO')
