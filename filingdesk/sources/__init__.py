"""Read raw items from tables, workbooks and delimited text, and quarantine unreadable input."""
