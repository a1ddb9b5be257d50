"""Data quality checks to run on the raw inputs before a refresh."""
