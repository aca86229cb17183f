"""Spark jobs that measure how well electric-vehicle charging keeps up with demand."""

__version__ = "0.1.0"
