"""Incremental versions of the audits for data that keeps arriving."""
