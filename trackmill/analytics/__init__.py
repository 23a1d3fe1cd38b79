"""Popularity analytics by audio feature, genre, artist and decade."""
