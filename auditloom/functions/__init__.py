"""Column expressions for JSON fields, timestamps, paths, event classification and text sanitization."""
