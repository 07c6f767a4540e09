"""Lightweight models trained on large tables.

Spark aggregates the rows into counts of bounded size. Each model is fitted to those counts and
applied as a SQL expression.
"""
