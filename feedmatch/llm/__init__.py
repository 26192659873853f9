"""Text-corpus operators: deduplication, scoring, mixing, archives and token files."""
