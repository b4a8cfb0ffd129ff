"""Structured Streaming versions of the arrivals load and monitors."""
