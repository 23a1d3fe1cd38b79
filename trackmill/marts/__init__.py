"""The four gold marts: audio by decade, top tracks, genre popularity and top artists."""
