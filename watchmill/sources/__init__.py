"""Data sources and storage: the landing zone, CSV files and stored tables."""
