"""Structured Streaming forms of event history and latest state."""
