"""Read-only query plans that connect operators and reports to the landing zone or a store."""
