"""Analytics reports for following up on filings. Each report takes cleaned items."""
