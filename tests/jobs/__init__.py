"""Tests for job outputs and reruns."""
