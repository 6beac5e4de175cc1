"""Collect, store and analyse option and index candles with Apache Spark."""

__version__ = "0.1.0"
