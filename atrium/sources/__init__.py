"""Data sources: raw tables, delivered files, relational databases and web services."""
