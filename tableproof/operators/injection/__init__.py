"""Inject known defects into tables and measure their effects."""
