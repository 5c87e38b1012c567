"""Listening analytics and collaborative filtering on Spark."""

__version__ = "0.1.0"
