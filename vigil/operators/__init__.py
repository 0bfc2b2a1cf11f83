"""DataFrame-in, DataFrame-out operators over the monitoring source tables."""
