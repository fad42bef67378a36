"""Data sources and sinks: the feed, stored tables, the catalog and scratch storage."""
