"""Data quality checks for observations: data tests, freshness and price outliers."""
