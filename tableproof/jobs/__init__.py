"""Batch jobs that read and write tables in a namespace. Each job is safe to rerun."""
