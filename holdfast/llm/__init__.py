"""Text corpus preparation for language-model training: filtering, deduplication, scans, tokenisation and packing."""
