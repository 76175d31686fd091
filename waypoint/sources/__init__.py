"""Readers: the event feeds, raw JSON lines, the raw layer and stored tables."""
