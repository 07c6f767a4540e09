"""Infer undeclared rules, keys and relationships from data."""
