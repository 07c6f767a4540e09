"""Substring deduplication: remove long repeated passages from a corpus using suffix arrays."""
