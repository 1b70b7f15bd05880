"""Structured Streaming jobs that incrementally update the lake, the vault and real-time aggregates."""
