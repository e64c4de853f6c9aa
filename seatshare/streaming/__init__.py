"""Structured Streaming ingest of crawled pages with per-url upserts."""
