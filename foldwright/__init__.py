"""Leakage-safe auditing, cross-validation and scoring of tabular data on Spark."""

__version__ = "0.1.0"
