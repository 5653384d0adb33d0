"""Sinks: the day-partitioned store, views, materializations and exports."""
