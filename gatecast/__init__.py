"""Attendance forecasting for ball games on Apache Spark, from raw data ingestion to reporting."""

__version__ = "0.1.0"
