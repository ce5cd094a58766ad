"""Data quality checks for source data that would make the warehouse incorrect or incomplete."""
