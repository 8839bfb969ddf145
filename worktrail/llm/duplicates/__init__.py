"""Near-duplicate detection and deduplication using an n-gram Jaccard similarity join."""
