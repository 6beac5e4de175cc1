"""Structured Streaming jobs that keep the store current as files land."""
