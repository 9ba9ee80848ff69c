"""Data quality checks for source data, lookups and delivered documents."""
