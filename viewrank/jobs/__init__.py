"""Idempotent batch jobs that maintain the tables at the given storage locations."""
