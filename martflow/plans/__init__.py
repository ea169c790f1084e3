"""Whole jobs: read inputs, run operators, write reports and tables."""
