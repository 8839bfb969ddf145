"""PII detection and redaction using fixed patterns and a trained character-level tagger."""
