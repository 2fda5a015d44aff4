"""Readers for the raw response logs and lookup tables, and the landing sink."""
