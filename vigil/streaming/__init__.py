"""Structured Streaming: message parsing, ingestion, quarantine, transformation, scoring."""
