"""Shared operator utilities for running Arrow code on Spark and processing batches of text."""
