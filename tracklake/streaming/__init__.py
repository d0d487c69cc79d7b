"""Structured Streaming jobs over the page feed, with checkpointed state."""
