"""DataFrame operators: preparation, ALS training, scoring, ranking windows, metrics and the blocked top-k."""
