"""Column expressions for timestamps, text, JSON fields, frame chunks and JPEG headers."""
