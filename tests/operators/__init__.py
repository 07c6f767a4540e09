"""Operator unit tests. Each test builds its own input rows."""
