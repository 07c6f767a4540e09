"""Plans that profile the columns of the shop tables."""
