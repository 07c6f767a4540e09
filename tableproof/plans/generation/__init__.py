"""Plans that generate synthetic data at the scale of the retail tables."""
