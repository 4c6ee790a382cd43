"""Hullmark: build and monitor a tanker database with PySpark."""

__version__ = "0.1.0"
