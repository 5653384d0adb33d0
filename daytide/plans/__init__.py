"""Lifecycle plans: daily loads, rebuilds, backfills, rotations, scripts."""
