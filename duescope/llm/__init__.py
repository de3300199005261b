"""Text-corpus operators: quality, deduplication, tokenising, archives, pages."""
