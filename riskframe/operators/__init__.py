"""DataFrame operators: cleaning, splitting, statistics, ranking metrics and decision thresholds."""
