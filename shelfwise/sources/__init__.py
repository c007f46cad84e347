"""Readers for raw order files, stock and master CSV, databases and stored results."""
