"""Data quality checks for deliveries, staging and the star schema, plus catalogue match repairs."""
