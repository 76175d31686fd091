"""Reusable DataFrame operators: ordered numbering, interval tagging, lifecycle and merges."""
