"""Structured Streaming jobs: masking and authorising rows as they arrive."""
