"""Spark jobs for football event logs, game sales, icon colours and building sensors."""

__version__ = "0.1.0"
