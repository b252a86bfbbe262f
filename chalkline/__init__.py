"""Occupancy analytics for climbing gyms on Apache Spark."""

__version__ = "0.1.0"
