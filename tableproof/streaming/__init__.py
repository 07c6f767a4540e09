"""Structured Streaming jobs for validation, profiling and defect injection.

These jobs use no watermarks, so late data is never dropped and results do not depend on arrival
order or micro-batch boundaries. Each job can restart without losing or duplicating rows.
"""
