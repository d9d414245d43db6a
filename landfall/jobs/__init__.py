"""Batch jobs that modify curated tables: loading, recovery and maintenance."""
