"""Spark jobs for word counts, co-rated movie pairs, shortest paths and output reconciliation."""

__version__ = "0.1.0"
