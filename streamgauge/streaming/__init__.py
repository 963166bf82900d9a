"""Structured Streaming jobs: the micro-batch consumer and the streaming monitors."""
