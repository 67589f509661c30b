"""Data quality checks for source files, records and timeliness."""
