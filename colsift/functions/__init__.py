"""Spark SQL expression builders for value-level checks and conversions.

Each builder takes and returns SQL strings. A table with 1,400 columns needs thousands of
expressions; each costs one JVM call as a string, compared with dozens as a ``Column`` object.
"""
