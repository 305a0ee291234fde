"""Structured Streaming jobs. Their results do not depend on arrival order, batching or restarts."""
