"""Standalone operators for column profiling and individual size reduction steps."""
