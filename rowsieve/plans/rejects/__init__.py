"""Analysis of archived rejected records."""
