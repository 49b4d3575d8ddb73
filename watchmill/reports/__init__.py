"""Reports for dashboards and analysts. Each takes DataFrames and returns a DataFrame."""
