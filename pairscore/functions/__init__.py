"""Column expressions: text handling, association scores and keeping rows by computed values."""
