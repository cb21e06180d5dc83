"""Reports and checks on the loaded tables."""
