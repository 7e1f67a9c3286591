"""Monitoring and fraud investigation reports on the loaded transactions."""
