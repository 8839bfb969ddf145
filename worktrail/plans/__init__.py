"""End-to-end batch pipelines, from source data to persisted output."""
