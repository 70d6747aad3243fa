"""Usage metering and analytics for mobile networks, on Apache Spark."""

__version__ = "0.1.0"
