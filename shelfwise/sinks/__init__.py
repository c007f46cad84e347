"""Writers for published supplier files and the keyed result tables."""
