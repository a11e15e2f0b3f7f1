"""Reports over cleaned records. Each takes DataFrames and returns a DataFrame."""
