"""Employee-specific table schemas, validation rules and cleaning logic."""
