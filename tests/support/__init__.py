"""Shared test utilities: brute-force reference implementations, synthetic data, and comparison helpers."""
