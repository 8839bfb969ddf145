"""Structured Streaming jobs that incrementally maintain stored tables.

Each job takes a streaming DataFrame and a target table path, and returns a configured
``DataStreamWriter``. The caller sets the trigger and starts the query. The checkpoint is stored
in the table's folder, so restarting a job with the same path resumes where it stopped.
"""
