"""Structured Streaming jobs: log collection, topic transport, event-time counts."""
