"""Statistical models fitted with distributed aggregations."""
