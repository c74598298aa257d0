"""Training corpus preparation: text extraction, filtering, deduplication and token files."""
