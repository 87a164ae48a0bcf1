"""Structured Streaming versions of the cleaning, totals and upsert jobs."""
