"""Column expressions: field parsing, word extraction and report text."""
