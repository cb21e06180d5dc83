"""Reading, writing and auditing CSV exports."""
