"""Inventory reports, stock feeds and word counts on Apache Spark."""

__version__ = "0.1.0"
