"""Synthetic dirty data generation for testing the cleaning rules at any scale."""
