"""Batch and streaming Spark metrics for app-store events, forum comments and phone usage."""

__version__ = "0.2.0"
