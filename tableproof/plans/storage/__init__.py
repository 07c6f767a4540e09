"""Plans that read and write catalog tables."""
