"""Jobs that modify tables: loads, merges and maintenance."""
