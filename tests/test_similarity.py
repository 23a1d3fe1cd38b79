import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    artist,
    make_artists_df,
    frame,
    collect_sorted_rows,
    track,
    make_valid_tracks_df,
)
from trackmill.catalogue.artists import deduplicate_artists
from trackmill.catalogue.links import track_credits
from trackmill.catalogue.queries import valid_tracks
from trackmill.similarity import kdtree
from trackmill.similarity.aliases import resolve_artist_aliases
from trackmill.similarity.tracks import find_nearest_neighbours, find_similar_tracks
from trackmill.sources.tables import read_artists


def make_edge_case_points(size):
    """Generate points with outliers, a coplanar subset and duplicates; a third are identical."""
    points = np.random.default_rng(6).normal(size=(size, 4))
    points[:5] *= 1e6
    points[5 : size // 3, 2] = 0.0
    points[10:13] = points[9]
    points[-size // 3 :] = 0.25
    return points


def test_kdtree_search_is_exact():
    points = make_edge_case_points(3000)[:2010]
    queries = np.vstack([points[::7], points[:50] * 3])
    indices = kdtree.find_nearest_candidates(
        points, queries, 6, np.full(len(queries), np.inf)
    )
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    actual = np.sort(np.take_along_axis(distances, indices, axis=1))
    assert actual == pytest.approx(np.sort(distances)[:, :6])


@pytest.mark.parametrize("cell_size", [3, 1000])
def test_nearest_neighbours_across_cells_match_brute_force(
    spark, like_a_cluster, cell_size
):
    points = make_edge_case_points(450)
    rows = [(str(n), point) for n, point in enumerate(points)]
    points_df = frame(spark, rows, "id string, point array<double>")
    result = collect_sorted_rows(find_nearest_neighbours(points_df, 5, cell_size))
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    pairs = {
        (query_id, neighbour_id)
        for query_id, _, neighbour_id, _ in result
        if query_id != neighbour_id
    }
    assert len(pairs) == len(result) == 450 * 5
    for query_id, rank, neighbour_id, distance in result:
        assert distance == pytest.approx(distances[int(query_id), int(neighbour_id)])
        assert distance == pytest.approx(np.sort(distances[int(query_id)])[rank])


def test_small_catalogue_returns_all_neighbours_with_non_null_features(spark):
    rows = [track("a"), track("a"), track("b", tempo=180, duration_ms=440_000)]
    rows += [track("c", tempo=1e300), track("mute", energy=None)]
    result = collect_sorted_rows(find_similar_tracks(make_valid_tracks_df(spark, rows)))
    assert len(result) == 6
    assert result[:2] == [
        ("a", 1, "b", pytest.approx(0.5)),
        ("a", 2, "c", pytest.approx(5e297)),
    ]


def make_small_genre_sets():
    rng = random.Random(8)
    genre_sets = [
        {f"g{n}" for n in rng.sample(range(12), rng.randint(1, 6))} for _ in range(400)
    ]
    return genre_sets + [{"g0"}] * 80 + [{"alone"}, {"pair"}, {"pair", "x"}]


def test_aliases_require_similar_names_and_matching_genres(spark, like_a_cluster):
    # Synthetic artists and misspellings.
    artists_by_id = {
        "main": ("The Blüe Owls", ["folk", "pop"]),
        "caps": (" BLUE  OWLS", ["pop", "folk"]),
        "typo": ("Blue Owl", ["folk", "pop"]),
        "namesake": ("Blue Owls", ["metal"]),
        "plain1": ("Mira Stone", []),
        "plain2": ("mira stone.", None),
        "same1": ("Jon Reed", []),
        "same2": ("Jon Reed", []),
        "word1": ("Echo", []),
        "word2": ("ECHO", []),
        "short1": ("Ann", ["pop"]),
        "short2": ("Anna", ["pop"]),
        "number1": ("Quartet 1", ["jazz"]),
        "number2": ("Quartet 12", ["jazz"]),
        "blank1": ("", ["pop"]),
        "blank2": ("?", ["pop"]),
        "blank3": (None, ["pop"]),
    }
    rows = [
        artist(key, genres, name=name) for key, (name, genres) in artists_by_id.items()
    ]
    artists = make_artists_df(spark, rows)
    credits = track_credits(
        make_valid_tracks_df(spark, [track("t", ["main"]), track("u", ["plain2"])])
    )
    assert collect_sorted_rows(
        resolve_artist_aliases(artists, credits), "artist_id", "canonical_id", "nb_ids"
    ) == [
        ("caps", "main", 3),
        ("main", "main", 3),
        ("plain1", "plain2", 2),
        ("plain2", "plain2", 2),
        ("typo", "main", 3),
    ]


def test_alias_resolution_tolerates_typos_and_genre_differences(spark):
    # Synthetic artists. Each case is a pair of (name, genres) records with separate ids.
    long_name = "".join(random.Random(3).choices("abcdefg ", k=600))
    matching_pairs = {
        "changed": (("Harbour Lights", ["folk"]), ("Harbour Nights", ["folk"])),
        "swapped": (("Velvet Motor", ["rock"]), ("Velvet Mootr", ["rock"])),
        "case": (("Nina Vale", ["jazz"]), ("NINA VALE", ["Jazz"])),
        "extra": (("Cold Garden", ["pop"]), ("Cold Gardn", ["pop", "soul"])),
        "bare": (("Otto & Mae", ["ska"]), ("Otto and Mae", [])),
        "long": (
            (long_name, ["dub"]),
            (f"{long_name[:300]}z{long_name[300:]}", ["dub"]),
        ),
        "company": (("Silverline", []), ("Silverlane", [])),
    }
    non_matching_pairs = {
        "namesake": (("Red Fox", ["folk"]), ("red fox", ["metal"])),
        "bridged": (("Ida Lune", ["folk"]), ("Ida Lune", ["metal", "punk"])),
        "unbacked": (("Goldenline", []), ("Goldenlane", [])),
    }
    rows = [
        artist(f"{key}{index}", genres, name=name)
        for key, pair in (matching_pairs | non_matching_pairs).items()
        for index, (name, genres) in enumerate(pair)
    ]
    rows.append(artist("bridge", [], name="IDA LUNE"))
    tracks = [track(f"t{n}", [f"company{n}", "friend"]) for n in (0, 1)]
    aliases = resolve_artist_aliases(
        make_artists_df(spark, rows), track_credits(make_valid_tracks_df(spark, tracks))
    )
    expected = [
        (f"{key}{index}", f"{key}0") for key in matching_pairs for index in (0, 1)
    ]
    expected += [("bridge", "bridge"), ("bridged1", "bridge")]
    assert collect_sorted_rows(aliases, "artist_id", "canonical_id") == sorted(expected)


def test_alias_is_resolved_despite_other_artists_with_same_name(spark):
    # Synthetic artists.
    genres = ["pop", "rock", "jazz"]
    rows = [
        artist("john", genres, name="John Smith"),
        artist("jon", genres, name="Jon Smith"),
        *(artist(genre, [genre], name="John Smith") for genre in genres),
        artist("wide", [*genres, "ska", "dub", "folk", "soul"], name="John Smith"),
    ]
    credits = track_credits(make_valid_tracks_df(spark, [track("t", ["john"])]))
    aliases = resolve_artist_aliases(make_artists_df(spark, rows), credits)
    assert collect_sorted_rows(aliases, "artist_id", "canonical_id") == [
        ("john", "john"),
        ("jon", "john"),
    ]


def test_aliases_match_brute_force_pairwise_scoring(spark, like_a_cluster):
    # Synthetic artists and misspellings. Names are similar only if they share a numeric suffix.
    rng = random.Random(4)
    rows = []
    tracks = []
    expected = set()
    variants = ["Mira Stone", "MIRA STONE", "MiraStone", "mirastone", "Mira Stome"]
    for suffix in range(100, 220):
        names = [
            f"{variant}{suffix}" for variant in rng.sample(variants, rng.randint(1, 4))
        ]
        artists_by_id = {
            f"{suffix}-{i}": (
                rng.choice(names),
                set(rng.sample("abcdefghijkl", nb_genres)),
            )
            for i, nb_genres in enumerate(
                rng.choices([0, 0, 0, 1, 1, 2, 3, 4, 7], k=14)
            )
        }
        collaborators = {
            key: f"pal{suffix}-{i // 2}"
            for i, key in enumerate(rng.sample([*artists_by_id], 6))
        }
        rows += [
            artist(key, sorted(genres), name=name)
            for key, (name, genres) in artists_by_id.items()
        ]
        tracks += [
            track(key, [key, collaborator])
            for key, collaborator in collaborators.items()
        ]
        clusters = {key: frozenset([key]) for key in artists_by_id}
        for a, (name_a, genres_a) in artists_by_id.items():
            matches = []
            for b, (name_b, genres_b) in artists_by_id.items():
                same_name = name_a.lower().replace(" ", "") == name_b.lower().replace(
                    " ", ""
                )
                score = (
                    1
                    + same_name
                    + (same_name and name_a != name_b and " " in name_a + name_b)
                )
                score += 2 * (collaborators.get(a, a) == collaborators.get(b, b))
                if genres_a and genres_b:
                    score += 2 * (
                        2 * len(genres_a & genres_b) >= len(genres_a | genres_b)
                    )
                    score -= 2 * genres_a.isdisjoint(genres_b)
                if a != b and score >= 3 and (genres_b or not genres_a):
                    matches.append((-score, -len(genres_b), b))
            for *_, b in matches if genres_a else sorted(matches)[:1]:
                clusters |= dict.fromkeys(
                    clusters[a] | clusters[b], clusters[a] | clusters[b]
                )
        expected |= {cluster for cluster in clusters.values() if len(cluster) > 1}

    aliases = resolve_artist_aliases(
        make_artists_df(spark, rows), track_credits(make_valid_tracks_df(spark, tracks))
    )
    actual_clusters = defaultdict(set)
    for key, canonical_id in collect_sorted_rows(aliases, "artist_id", "canonical_id"):
        actual_clusters[canonical_id].add(key)
    assert set(map(frozenset, actual_clusters.values())) == expected


def test_alias_precision_and_recall_on_injected_artists(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rng = random.Random(1)
    artists = read_artists(spark, data_dir)
    eligible_artists = deduplicate_artists(artists).filter(
        r"name RLIKE '^\\p{L}{3,}\\b.{4}' AND genres LIKE '[_%]'"
    )
    originals = sorted(eligible_artists.select("id", "name", "genres").collect())
    # Synthetic misspellings and genre differences.
    mutations = [
        lambda name, genres: (f"{name[:2]}q{name[3:]}", genres),
        lambda name, genres: (name[0] + name[2] + name[1] + name[3:], genres),
        lambda name, genres: (name[0] + name[2:], genres.title()),
        lambda name, genres: (name.upper(), f"['extra', {genres[1:]}"),
        lambda name, genres: (f"The {name}", "[]"),
    ]
    injected = []
    for index, (key, name, genres) in enumerate(rng.sample(originals, 600)):
        is_alias = index % 2 == 0
        name, genres = mutations[index % 5](name, genres)
        genres = genres if is_alias else rng.choice(originals).genres
        injected.append((key, is_alias, artist(f"planted {key}", genres, name=name)))

    all_artists = artists.unionByName(
        make_artists_df(spark, [row for *_, row in injected])
    )
    aliases = resolve_artist_aliases(
        all_artists, track_credits(valid_tracks(spark, data_dir))
    )
    canonical_ids = dict(collect_sorted_rows(aliases, "artist_id", "canonical_id"))
    match_labels = [
        is_alias
        for key, is_alias, row in injected
        if canonical_ids.get(row["id"]) == canonical_ids.get(key, key)
    ]
    precision = np.mean(match_labels)
    recall = sum(match_labels) / 300
    print(f"precision {precision:.3f}, recall {recall:.3f}")
    assert min(precision, recall) > 0.95


def test_typos_match_at_every_name_length_without_materializing_all_variants(
    spark, stored_tables
):
    # Synthetic names, each with a one-character deletion and a one-character substitution variant.
    rows, expected = [], []
    for length in [*range(10, 60), 63, 64, 65, 66]:
        name = "".join(random.Random(length).choices("abcdefg", k=length))
        variants = [name, name[:5] + name[6:], f"{name[:2]}z{name[3:]}"]
        rows += [
            artist(f"{length}-{n}", name=variant) for n, variant in enumerate(variants)
        ]
        expected += [(f"{length}-{n}", f"{length}-0") for n in range(3)]
    credits = track_credits(make_valid_tracks_df(spark, [track("t", ["other"])]))
    aliases = resolve_artist_aliases(make_artists_df(spark, rows), credits)
    assert collect_sorted_rows(aliases, "artist_id", "canonical_id") == sorted(expected)
    assert max(table.count() for table in stored_tables) <= 3 * len(rows)
