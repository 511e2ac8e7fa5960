"""Spark jobs over daily snapshots of a paginated catalogue of characters and events."""

__version__ = "0.1.0"
