"""Data quality checks for issues the report hides: cleaning losses, duplicates and ambiguous keys."""
