"""DataFrame-in, DataFrame-out operators: split, baselines, metrics, factor scoring, lookups."""
