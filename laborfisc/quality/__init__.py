"""Source data quality checks: period coverage, record validity and cross-source consistency."""
