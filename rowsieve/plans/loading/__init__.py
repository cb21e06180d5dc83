"""The full load: from a raw export to the clean and rejected tables."""
