"""Jobs over the offer log: per-run comparisons, trends across runs and incremental price tables."""
