"""Column expressions for text, names, JSON lines and HTML."""
