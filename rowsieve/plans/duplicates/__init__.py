"""Analysis and resolution of duplicate records for the same person."""
