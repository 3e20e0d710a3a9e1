"""Batch sales analytics on Spark: typed layers, published tables and reports."""

__version__ = "0.1.0"
