"""Order sentiment analytics for web shops, on Apache Spark."""

__version__ = "0.1.0"
