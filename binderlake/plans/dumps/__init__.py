"""Plans that read the raw catalog and price dumps."""
