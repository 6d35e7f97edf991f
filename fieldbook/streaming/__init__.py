"""Structured Streaming jobs whose state and progress survive restarts."""
