"""Column profiling operators."""
