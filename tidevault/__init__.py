"""Spark jobs for change data capture (CDC), Data Vault loading and data marts."""

__version__ = "0.1.0"
