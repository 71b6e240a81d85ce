"""Column expressions for validation, timestamps, JSON type checks and text analysis."""
