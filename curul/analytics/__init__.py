"""Reports on the raw tables. Each takes the session and the input folder and returns a DataFrame."""
