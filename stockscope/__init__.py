"""Spark jobs that identify active finished goods and raw materials by site and week."""

__version__ = "0.1.0"
