"""Plans that curate ingested data into trusted tables."""
