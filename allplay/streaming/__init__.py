"""Structured Streaming jobs over the growing response logs."""
