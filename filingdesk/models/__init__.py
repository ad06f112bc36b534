"""Invoice and payer models. Aggregation runs in Spark; only bounded results reach the driver."""
