"""Plans that replay the shop tables as streams."""
