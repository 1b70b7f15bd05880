"""Column expressions for hash keys, JSON parsing, field decoding and timestamp arithmetic."""
