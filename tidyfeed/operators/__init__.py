"""DataFrame-in, DataFrame-out operators for series preparation and feed validation."""
