"""Validation and rollups over the manager hierarchy, which no foreign key constraint enforces."""
