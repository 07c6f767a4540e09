"""Plans that monitor the shop tables over time."""
