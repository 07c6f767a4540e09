"""Scalar expression builders.

These functions take and return Spark SQL strings, so they compose with conditions defined in
constants and settings and need no active SparkSession. Wrap column names in `quoted` first.
"""
