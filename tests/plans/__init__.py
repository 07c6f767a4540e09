"""End-to-end tests for the built-in plans, run on directories of tables."""
