"""Data quality checks for source data, and entity resolution across ids."""
