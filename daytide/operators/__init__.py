"""DataFrame-to-DataFrame operators over day-keyed tables."""
