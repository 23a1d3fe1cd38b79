"""Incremental loads of track deliveries and artist updates, and comparisons between snapshots."""
