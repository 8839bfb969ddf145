"""Counting, flattening, nesting and summarising profile records."""
