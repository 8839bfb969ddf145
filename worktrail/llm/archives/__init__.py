"""Web archives: reading legacy ARC files and converting them to WARC."""
