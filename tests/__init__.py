"""Tests for the ledgerlake library."""
