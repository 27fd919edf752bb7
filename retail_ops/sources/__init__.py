"""Readers for stored tables, text lists and stored JSON replies."""
