"""Click-through-rate features, models and monitoring for ad-impression logs, on PySpark."""

__version__ = "0.1.0"
