"""Incremental jobs over landed trip files: Structured Streaming with checkpoints, and file landing."""
