"""Data quality checks that find rows, keys and values that violate an expectation."""
