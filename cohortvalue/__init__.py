"""Customer lifetime value analytics on Spark: features, reports, a two-stage model and live tables."""

__version__ = "0.1.0"
