"""Small synthetic tables covering all known source data quality issues, plus extra edge cases.

The data is skewed: one track id, one credited artist, one genre and one delivery are hot keys.
"""

import random

from tests.support import artist, delivery, track, update

ARTIST_ID_SAMPLES = [f"a{i}" for i in range(40)] + ["A1", "", " a1", "ä", "😀", "￿"]
GENRE_SAMPLES = [
    "pop",
    "Pop",
    "rock",
    "jazz",
    "rock'n'roll",
    "r&b",
    "folk, live",
    "",
    "演歌",
]
TITLE_SAMPLES = [
    "Blue",
    "blue  ",
    "Blue - Live",
    "BLUE (1999)",
    "Café",
    "Café - Mix",
    " (x)",
    "",
    "😀",
]

# Synthetic, deliberately malformed test values.
BAD_INTEGERS = [None, "", "abc", "-1", "150", "85.7", " 85 ", "+7", "1e2", "7.", ".5"]
BAD_INTEGERS += ["9" * 20, "٣"]
BAD_DECIMALS = [
    None,
    "",
    "0,73",
    "2.5e-05",
    "NaN",
    "Infinity",
    "1e999",
    "1f",
    "-0.1",
    "1.2",
    "1e9",
]
BAD_DATES = [None, "199", "n/a 0", "0000", "1998-02-30", "17/06/1998", "12.03.1998"]
BAD_DATES += [" 1998", "-015"]
BAD_LISTS = [None, "", "[]", "['a1','a2']", "['a1', ]", '["a1"]', "a1"]
BAD_LISTS += ["['a1', 'a1']", "['nobody']"]


def make_edge_case_tables(seed=7):
    """Generate the edge-case tables as keyword arguments for ``write_tables``."""
    rng = random.Random(seed)

    def maybe_corrupt(bad_values, value):
        return rng.choice(bad_values) if rng.random() < 0.08 else value

    def maybe_hot_key(hot_key, other_key):
        return hot_key if rng.random() < 1 / 3 else other_key

    def random_track(num_ids):
        artist_ids = [maybe_hot_key("a0", rng.choice(ARTIST_ID_SAMPLES))]
        artist_ids += rng.sample(ARTIST_ID_SAMPLES, rng.choice([0, 0, 0, 1, 2]))
        year = rng.choice([1910, 1920, 1955, 1961, 1962, 1966, 1990, 1999, 2000, 2020])
        return track(
            maybe_corrupt(
                [None, ""], maybe_hot_key("t0", f"t{rng.randrange(num_ids)}")
            ),
            name=maybe_corrupt([None], rng.choice(TITLE_SAMPLES)),
            popularity=maybe_corrupt(
                BAD_INTEGERS, rng.choice([0, 12, 35, 50, 70, 71, 90, 100])
            ),
            duration_ms=maybe_corrupt(
                [*BAD_INTEGERS, "0", "3000000000"], rng.randrange(9**5, 9**6)
            ),
            explicit=maybe_corrupt([None, "True"], rng.randrange(2)),
            id_artists=maybe_corrupt(BAD_LISTS, artist_ids),
            release_date=maybe_corrupt(
                BAD_DATES, f"{year}{rng.choice(['', '-02', '-02-29', '-13'])}"
            ),
            danceability=maybe_corrupt(
                BAD_DECIMALS, rng.choice([0, 0.35, 0.6, 0.613, 1])
            ),
            energy=maybe_corrupt(BAD_DECIMALS, round(rng.uniform(0.4, 0.8), 7)),
            tempo=maybe_corrupt(BAD_DECIMALS, round(rng.gauss(120, 20), 5)),
        )

    def random_artist(artist_id):
        genres = [
            maybe_hot_key("pop", rng.choice(GENRE_SAMPLES))
            for _ in range(rng.randrange(4))
        ]
        return artist(
            maybe_corrupt([None], artist_id),
            maybe_corrupt(BAD_LISTS, genres),
            name=maybe_corrupt([None, ""], rng.choice(["Ana", "ana", "Bo", "Çelik"])),
            followers=rng.choice([None, 0.0, 1e3]),
            popularity=rng.choice([None, 10, 90]),
        )

    def random_update(update_id):
        row = random_artist(maybe_hot_key("a0", rng.choice(ARTIST_ID_SAMPLES)))
        return update(update_id, row, rng.randrange(150, 230))

    # These hours span the start of daylight saving time in the test session's time zone.
    deliveries = []
    for i in range(300):
        export_hour = 150 + rng.randrange(300) / 4
        delay = rng.choice([0, 0.01, 1, 1.01, 30, 100])
        deliveries.append(
            delivery(1000 - i, random_track(700), export_hour, export_hour + delay)
        )
    deliveries += rng.choices(deliveries, k=20) + [deliveries[0]] * 150
    rng.shuffle(deliveries)

    tracks = [random_track(500) for _ in range(900)]
    return {
        "tracks": tracks + rng.choices(tracks, k=40),
        "artists": [
            random_artist(artist_id)
            for artist_id in ["a0", *rng.choices(ARTIST_ID_SAMPLES, k=60)]
        ],
        "deliveries": deliveries,
        "updates": [random_update(i) for i in range(200)],
    }
