"""Predict how users rate businesses, on Apache Spark."""

__version__ = "0.1.0"
