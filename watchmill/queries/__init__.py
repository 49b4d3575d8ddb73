"""Query entry points: each takes a SparkSession and a landing folder, and returns a DataFrame.

Queries that need stored tables run their jobs against a temporary store, so they can run on any
landing folder without modifying a real store. The accompanying ``.sql`` files define equivalent
queries in DuckDB SQL; see ``statements``.
"""
