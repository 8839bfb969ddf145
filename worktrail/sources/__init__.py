"""Readers and writers for JSON Lines profiles, Parquet tables and scratch storage."""
