"""Readers for tables, topics and provider responses."""
