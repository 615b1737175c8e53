"""Data quality checks for source files and loaded tables."""
