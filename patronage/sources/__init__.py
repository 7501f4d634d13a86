"""Readers and writers: warehouse tables, raw CSV exports, JSON exports and SQL."""
