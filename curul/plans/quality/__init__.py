"""Data quality reports that show editors what to fix in the raw data."""
