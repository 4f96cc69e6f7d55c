"""Spark jobs that convert a solar-radiation network's raw logger files into monthly archives."""

__version__ = "0.1.0"
