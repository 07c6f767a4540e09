"""Plans that infer rules and constraints from the retail tables."""
