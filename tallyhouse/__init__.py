"""Report-usage analytics on Spark: from the labs' monthly extracts to dashboard tables."""

__version__ = "0.2.0"
