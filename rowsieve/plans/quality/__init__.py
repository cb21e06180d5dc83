"""Data quality checks that find issues in an export and attribute them to source systems."""
