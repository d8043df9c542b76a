"""Text-corpus jobs: near-duplicates, language and quality scoring, secret and
licence scans, source mixing, tokenising, web-capture repair, vector search."""
