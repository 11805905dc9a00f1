"""Generic DataFrame transformations. Rules, thresholds and window lengths are parameters, not sepsis-specific."""
