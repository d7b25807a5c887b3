"""Data sources and sinks: tables, files, topics and scratch storage."""
