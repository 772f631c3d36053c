"""Turn property-sale extracts into linked, analysis-ready tables with Apache Spark."""

__version__ = "0.1.0"
