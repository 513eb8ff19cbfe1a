"""Structured Streaming jobs over landed exports that keep tables and aggregates current."""
