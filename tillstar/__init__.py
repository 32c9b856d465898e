"""Tillstar: a Spark retail warehouse that turns raw exports into a star schema and reports."""

__version__ = "0.1.0"
