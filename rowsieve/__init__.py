"""Validate, clean, load and report on messy employee records with PySpark."""

__version__ = "0.2.0"
