"""Spark jobs that classify e-commerce products from their text and images."""

__version__ = "0.1.0"
