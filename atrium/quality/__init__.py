"""Data quality checks for identifiers and primary keys."""
