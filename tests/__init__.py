"""Tests for the tableproof package."""
