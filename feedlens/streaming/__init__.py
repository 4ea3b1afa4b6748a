"""Structured Streaming jobs: the long-running forms of the feed jobs."""
