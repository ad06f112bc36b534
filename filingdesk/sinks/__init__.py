"""Write the report as Parquet, CSV or workbooks. Each sink writes to a new directory."""
