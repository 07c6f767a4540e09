"""Plans that run data quality checks on the retail tables."""
