"""Curul: Spark jobs that load, link, validate and analyse parliamentary open data."""

__version__ = "0.1.0"
