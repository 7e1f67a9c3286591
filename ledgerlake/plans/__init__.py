"""Load planning: split loads into time intervals, scheduled windows and write batches."""
