"""Spark DataFrame jobs for employment history analytics."""

__version__ = "0.1.0"
