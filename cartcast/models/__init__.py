"""Models that predict the reorder probability of a candidate product."""
