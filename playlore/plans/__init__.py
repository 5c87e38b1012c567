"""Batch jobs: entry points that take input and output locations."""
