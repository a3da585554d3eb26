"""Structured Streaming jobs: check-in admission, live attendance counts and
a live employee summary, each restartable from its checkpoint."""
