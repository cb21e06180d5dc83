"""Incremental updates and history tracking for the employee table."""
