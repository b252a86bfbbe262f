"""Ingest captured pages into the log and monitor scrape runs."""
