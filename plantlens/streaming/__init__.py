"""Continuous ingestion of lab rows with Structured Streaming."""
