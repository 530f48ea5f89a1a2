"""Data sources and sinks: raw tables, spreadsheets, CSV files, scratch storage and the warehouse."""
