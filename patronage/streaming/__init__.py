"""Structured Streaming jobs: ingest of dropped files, daily sales, a customer summary merged day by day."""
