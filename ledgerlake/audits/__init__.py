"""Read-only checks of loads, merges and data quality."""
