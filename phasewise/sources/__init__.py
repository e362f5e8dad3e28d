"""Reading landed pages: the landing listing, NDJSON lines and their records."""
