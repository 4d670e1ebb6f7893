"""DataFrame transformations. Rules and thresholds are always passed as arguments."""
