"""Schemas of the raw tables.

Track fields are all strings. Schema inference would need an extra pass over the data and turn a
release date such as ``1930`` into a timestamp, so columns are cast only after validation.
"""

TRACK_COLUMNS = (
    "id",
    "name",
    "popularity",
    "duration_ms",
    "explicit",
    "id_artists",
    "release_date",
    "danceability",
    "energy",
    "loudness",
    "acousticness",
    "valence",
    "tempo",
)
ARTIST_VALUE_COLUMNS = ("name", "followers", "popularity", "genres")

TRACKS_SCHEMA = ", ".join(f"{column} string" for column in TRACK_COLUMNS)
ARTISTS_SCHEMA = (
    "id string, name string, followers double, popularity int, genres string"
)
TRACK_DELIVERIES_SCHEMA = f"delivery_id bigint, exported_at timestamp_ntz, received_at timestamp_ntz, {TRACKS_SCHEMA}"
ARTIST_UPDATES_SCHEMA = f"update_id bigint, changed_at timestamp_ntz, {ARTISTS_SCHEMA}"
