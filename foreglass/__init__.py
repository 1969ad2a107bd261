"""Hourly weather forecasting and imbalanced classification as Spark jobs."""

__version__ = "0.1.0"
