"""Track similarity by audio features, artist similarity by genre, and artist alias resolution."""
