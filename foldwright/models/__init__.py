"""Baseline classifiers and cross-validation."""
