"""Structured Streaming jobs: the panel and its deliveries kept current as rows arrive."""
