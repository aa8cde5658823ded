"""Atrium: PySpark ETL and analytics jobs for a shopping mall operator."""

__version__ = "0.1.0"
