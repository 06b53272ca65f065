"""Spark jobs for point-of-sale analytics across a restaurant chain."""

__version__ = "0.1.0"
