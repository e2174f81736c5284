"""Tillroll: the data warehouse of a restaurant chain, built from plain PySpark jobs."""

__version__ = "0.1.0"
