"""Data quality, reconciliation and warehousing of treasury trade records on Apache Spark."""

__version__ = "0.1.0"
