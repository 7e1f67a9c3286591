"""Readers for the three transaction sources: a feed, CSV files and JSON messages."""
