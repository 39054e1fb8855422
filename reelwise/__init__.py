"""Ratings analytics and movie recommendation as distributed PySpark jobs."""

__version__ = "0.1.0"
