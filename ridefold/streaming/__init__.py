"""Structured Streaming jobs over the trip feed: file ingestion into bronze,
a continuously upserted current-state table and live daily revenue."""
