"""Structured Streaming: topic landing, the multi-topic ingestion job and live queries."""
