"""Clean messy sales feeds, model them as fact tables and build reports with Spark."""

__version__ = "0.1.0"
