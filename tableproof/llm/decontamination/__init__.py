"""Detect and remove benchmark contamination in training documents."""
