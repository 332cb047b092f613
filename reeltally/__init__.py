"""Favourite-movie analytics over large rating datasets, on Apache Spark."""

__version__ = "0.1.0"
