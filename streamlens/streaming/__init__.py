"""Structured Streaming jobs. Each stores its checkpoint and output in a single directory."""
