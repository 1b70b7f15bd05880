"""Batch and streaming readers for the CDC log and the table extracts."""
