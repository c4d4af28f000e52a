"""Workforce benchmarking, candidate matching and success analysis on Apache Spark."""

__version__ = "0.1.0"
