"""Structured Streaming jobs for incoming play and request files."""
