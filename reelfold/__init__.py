"""Reelfold: build, sync, edit, search and analyse a film catalogue with PySpark."""

__version__ = "0.1.0"
