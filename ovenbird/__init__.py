"""Sales analytics and back-office data jobs for a restaurant chain, on Apache Spark."""

__version__ = "0.1.0"
