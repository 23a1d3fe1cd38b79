"""Test the graph jobs against brute-force implementations on small synthetic artist lineups."""

import random
from collections import Counter, defaultdict
from itertools import count, pairwise, permutations

import numpy as np
import pytest

from tests.support import frame, collect_sorted_rows
from trackmill.catalogue.queries import track_credits
from trackmill.graph import queries, suggestions, waves
from trackmill.graph.communities import communities
from trackmill.graph.influence import compute_pagerank
from trackmill.graph.network import MAX_PAIRED_ARTISTS, Network, components

# With max_paired=2, every track with more than two artists is an ensemble, and many overlap.
parametrize_max_paired = pytest.mark.parametrize("max_paired", [MAX_PAIRED_ARTISTS, 2])


def make_edge_case_lineups():
    """Build lineups with a hub, a random subgraph, a leaf, a clique, a repeated pair and an isolate."""
    rng = random.Random(2)
    artist_ids = [f"c{n}" for n in range(30)]
    return [
        *(["hub", f"fan{n}"] for n in range(40)),
        *(rng.sample(artist_ids, rng.choice([2, 3])) for _ in range(45)),
        ["hub", "c1", "c2", "C2", "é"],
        ["é", "tail"],
        [f"choir{n}" for n in range(25)],
        *[["x", "y"]] * 3,
        ["soloist"],
    ]


def make_credits_df(spark, lineups):
    rows = [(f"t{n}", artist) for n, lineup in enumerate(lineups) for artist in lineup]
    return frame(spark, rows, "id string, artist_id string")


def make_network(spark, lineups, max_paired=MAX_PAIRED_ARTISTS):
    return Network(make_credits_df(spark, lineups), max_paired)


def build_adjacency(lineups):
    adjacency = {artist: Counter() for lineup in lineups for artist in lineup}
    for lineup in lineups:
        for artist, other in permutations(lineup, 2):
            adjacency[artist][other] += 1
    return adjacency


def load_sample_lineups(spark, data_root):
    lineups = defaultdict(list)
    for track_id, artist, _ in track_credits(spark, f"{data_root}/sf0.01").collect():
        lineups[track_id].append(artist)
    return lineups


def bfs_distances(source, adjacency):
    hops, queue = {source: 0}, [source]
    for artist in queue:
        for other in adjacency[artist].keys() - hops.keys():
            hops[other] = hops[artist] + 1
            queue.append(other)
    return hops


def test_connected_components_span_long_chains(spark, like_a_cluster):
    chain = random.Random(4).sample([f"link{n}" for n in range(120)], 120)
    lineups = [*make_edge_case_lineups(), *pairwise(chain)]
    adjacency = build_adjacency(lineups)
    reachable = {artist: bfs_distances(artist, adjacency) for artist in adjacency}
    expected = sorted(
        (artist, min(members), len(members)) for artist, members in reachable.items()
    )
    assert collect_sorted_rows(components(make_network(spark, lineups))) == expected


@pytest.mark.parametrize(
    ("source", "start"), [(None, "hub"), ("x", "x"), ("soloist", "soloist")]
)
def test_distances_match_reference_bfs(spark, source, start):
    adjacency = build_adjacency(make_edge_case_lineups())
    hops = bfs_distances(start, adjacency)

    def get_predecessor(artist):
        predecessors = [
            other
            for other in adjacency[artist]
            if artist in hops and hops[other] < hops[artist]
        ]
        return min(predecessors, default=None)

    result = waves.distances(make_network(spark, make_edge_case_lineups()), source)
    assert collect_sorted_rows(result) == sorted(
        (artist, hops.get(artist), get_predecessor(artist)) for artist in adjacency
    )


@parametrize_max_paired
def test_genres_propagate_by_majority_vote_of_distinct_neighbors(
    spark, like_a_cluster, max_paired
):
    adjacency = build_adjacency(make_edge_case_lineups())
    seed_labels = {
        "c3": ["b", "a"],
        "c4": ["b"],
        "c9": ["z"],
        "fan1": ["y"],
        "x": ["q"],
        "idle": ["a"],
    }
    labels = dict(seed_labels)
    expected = dict.fromkeys(adjacency.keys() - seed_labels.keys(), (None,) * 3)
    for iteration in count(1):
        votes_by_artist = {
            artist: Counter(
                genre for other in adjacency[artist] for genre in labels.get(other, [])
            )
            for artist in adjacency.keys() - labels.keys()
        }
        if not any(votes_by_artist.values()):
            break
        for artist, votes in votes_by_artist.items():
            if votes:
                genre = min(
                    votes, key=lambda genre, votes=votes: (-votes[genre], genre)
                )
                labels[artist], expected[artist] = [genre], (
                    genre,
                    iteration,
                    votes[genre],
                )

    genre_rows = [
        (artist, genre) for artist, genres in seed_labels.items() for genre in genres
    ]
    genres_df = frame(spark, genre_rows, "artist_id string, genre string")
    result = waves.propagate_genres(
        make_network(spark, make_edge_case_lineups(), max_paired), genres_df
    )
    assert collect_sorted_rows(result) == sorted(
        (artist, *assignment) for artist, assignment in expected.items()
    )


@parametrize_max_paired
def test_pagerank_matches_exact_solution_within_tolerance(spark, max_paired):
    adjacency = {
        artist: neighbors
        for artist, neighbors in build_adjacency(make_edge_case_lineups()).items()
        if neighbors
    }
    artist_ids = sorted(adjacency)
    weights = np.array(
        [[adjacency[artist][other] for other in artist_ids] for artist in artist_ids]
    )
    system_matrix = np.eye(len(artist_ids)) - 0.85 * weights / weights.sum(axis=0)
    exact_scores = np.linalg.solve(system_matrix, np.full(len(artist_ids), 0.15))

    result = collect_sorted_rows(
        compute_pagerank(make_network(spark, make_edge_case_lineups(), max_paired))
    )
    assert [row[:2] for row in result] == [
        (artist, len(adjacency[artist])) for artist in artist_ids
    ]
    assert [row[2] for row in result] == pytest.approx(exact_scores, rel=0.005)


@parametrize_max_paired
def test_recovers_planted_communities_from_reordered_and_repartitioned_input(
    spark, max_paired
):
    cliques = [[f"{prefix}{n}" for n in range(6)] for prefix in "abc"]
    lineups = [
        *cliques,
        *cliques,
        ["a1", "b1"],
        ["b2", "c2"],
        ["x0", "x1"],
        ["soloist"],
    ]
    adjacency = build_adjacency(lineups[:-1])
    expected = [
        (artist, len(adjacency[artist]), f"{artist[0]}0", 2 if artist[0] == "x" else 6)
        for artist in sorted(adjacency)
    ]
    credits_df = make_credits_df(spark, lineups[::-1]).repartition(3)
    assert collect_sorted_rows(communities(Network(credits_df, max_paired))) == expected


def test_communities_have_high_modularity_on_sample_data(spark, data_root):
    adjacency = build_adjacency(load_sample_lineups(spark, data_root).values())
    result = queries.collaboration_communities(spark, f"{data_root}/sf0.01")
    community_by_artist = dict(collect_sorted_rows(result, "artist_id", "community_id"))
    internal_weight, community_degrees = 0, Counter()
    for artist, neighbors in adjacency.items():
        for other, weight in neighbors.items():
            community_degrees[community_by_artist[artist]] += weight
            internal_weight += weight * (
                community_by_artist[artist] == community_by_artist[other]
            )
    total = community_degrees.total()
    assert (
        internal_weight / total
        - sum((degree / total) ** 2 for degree in community_degrees.values())
        > 0.75
    )


@pytest.mark.parametrize("size", [MAX_PAIRED_ARTISTS, MAX_PAIRED_ARTISTS + 1])
def test_large_lineups_sharing_one_artist_form_separate_communities(spark, size):
    lineups = [["A", *(f"{prefix}{n}" for n in range(size - 1))] for prefix in "wxyz"]
    community_sizes = set(
        collect_sorted_rows(
            communities(make_network(spark, lineups)), "community_id", "nb_artists"
        )
    )
    assert sorted(nb_artists for _, nb_artists in community_sizes) == [size - 1] * 3 + [
        size
    ]


def expected_recommendations(lineups, top_k):
    lineups_by_artist = defaultdict(list)
    for lineup in lineups:
        for artist in lineup if len(lineup) > 1 else []:
            lineups_by_artist[artist].append(lineup)
    for artist, own_lineups in sorted(lineups_by_artist.items()):
        sort_keys = {
            other: (1, -len(lineups_by_artist[other])) for other in lineups_by_artist
        }
        for first_hop in own_lineups:
            for partner in first_hop:
                for second_hop in lineups_by_artist[partner]:
                    path_key = (
                        0,
                        (len(first_hop) - 1)
                        * len(lineups_by_artist[partner])
                        * (len(second_hop) - 1),
                    )
                    sort_keys |= {
                        other: min(sort_keys[other], path_key) for other in second_hop
                    }
        candidates = sorted(
            (sort_keys[other], other)
            for other in set(lineups_by_artist).difference(*own_lineups)
        )
        yield from (
            (artist, rank, other)
            for rank, (_, other) in enumerate(candidates[:top_k], 1)
        )


@pytest.mark.parametrize("max_paired", [1_000, MAX_PAIRED_ARTISTS, 2])
def test_recommendations_match_reference_for_all_lineup_sizes(spark, max_paired):
    ensemble = [f"voice{n}" for n in range(MAX_PAIRED_ARTISTS + 1)]
    lineups = [
        *make_edge_case_lineups(),
        ensemble,
        ["guest", "voice7"],
        [*ensemble[90:], "c3"],
    ]
    result = collect_sorted_rows(
        suggestions.recommend_partners(make_network(spark, lineups, max_paired))
    )
    assert result == list(expected_recommendations(lineups, 5))
    assert {other for artist, _, other in result if artist == "guest"} < set(ensemble)


def test_recommends_all_non_neighbors_in_small_network(spark):
    lineups = [["a", "b", "c"], ["c", "d"], ["x", "y"], ["soloist"]]
    recommended = defaultdict(str)
    for artist, _, other in collect_sorted_rows(
        suggestions.recommend_partners(make_network(spark, lineups))
    ):
        recommended[artist] += other
    assert recommended == {
        "a": "dxy",
        "b": "dxy",
        "c": "xy",
        "d": "abxy",
        "x": "cabd",
        "y": "cabd",
    }


def test_recommendations_exclude_existing_ensemble_partners(spark):
    ensemble = [f"choir{n}" for n in range(12)]
    lineups = [
        ensemble,
        [*ensemble[:8], "guest"],
        *pairwise(ensemble),
        ["choir1", "x"],
        ["x", "y"],
    ]
    adjacency = build_adjacency(lineups)
    result = suggestions.recommend_partners(
        make_network(spark, lineups, max_paired=2), count=2
    )
    recommended = defaultdict(list)
    for artist, _, other in collect_sorted_rows(result):
        recommended[artist].append(other)
    for artist, neighbors in adjacency.items():
        candidates = adjacency.keys() - neighbors.keys() - {artist}
        assert (
            len(recommended[artist])
            == len(candidates & set(recommended[artist]))
            == min(2, len(candidates))
        )


def test_counts_partners_in_large_ensemble_without_pairwise_edges(spark):
    artist_ids = [f"voice{n}" for n in range(30_000)]
    network = make_network(
        spark,
        [artist_ids, artist_ids[:20_000], ["voice1", "voice2"], ["voice1", "guest"]],
    )
    counts = dict(network.partner_counts().collect())
    assert counts == dict.fromkeys(artist_ids, 29_999) | {"voice1": 30_000, "guest": 1}
    assert network.links.count() == 4


def test_overlapping_ensembles_materialize_no_table_larger_than_input(
    spark, stored_tables
):
    artist_ids = [f"voice{n}" for n in range(1_500)]
    lineups = [
        artist_ids[:1_400],
        *(random.Random(seed).sample(artist_ids, 150) for seed in range(40)),
    ]
    co_credited = defaultdict(set)
    for lineup in lineups:
        for artist in lineup:
            co_credited[artist].update(lineup)
    counts = dict(make_network(spark, lineups).partner_counts().collect())
    assert counts == {
        artist: len(members) - 1 for artist, members in co_credited.items()
    }
    assert max(table.count() for table in stored_tables) <= sum(map(len, lineups))


def test_recommendations_predict_held_out_collaborations(spark, data_root):
    lineups = load_sample_lineups(spark, data_root)
    train_graph, held_out_graph = (
        build_adjacency(
            [
                lineup
                for track_id, lineup in lineups.items()
                if track_id[-1].isdigit() == held_out
            ]
        )
        for held_out in (False, True)
    )
    train_artists = {artist for artist, neighbors in train_graph.items() if neighbors}
    recommended = defaultdict(set)
    for artist, _, other in queries.recommend_collaborators(
        spark, f"{data_root}/sf0.01"
    ).collect():
        recommended[artist].add(other)

    candidates = {
        artist: train_artists - {artist} - train_graph[artist].keys()
        for artist in train_artists
    }
    assert recommended.keys() == train_artists
    assert all(
        len(recommended[artist] & candidates[artist]) == 5 for artist in train_artists
    )
    new_partners = {
        artist: candidates[artist] & held_out_graph[artist].keys()
        for artist in train_artists & held_out_graph.keys()
    }
    assert (
        np.mean(
            [
                bool(recommended[artist] & partners)
                for artist, partners in new_partners.items()
                if partners
            ]
        )
        > 0.35
    )


def column_types(tables):
    return {dtype for table in tables for _, dtype in table.dtypes}


def test_community_iterations_materialize_only_bigints_and_no_per_track_counts(
    spark, stored_steps
):
    communities(make_network(spark, make_edge_case_lineups()))
    assert column_types(stored_steps["communities"] + stored_steps["moves"]) == {
        "bigint"
    }
    assert "tallies" not in stored_steps


def test_communities_are_unchanged_when_lineups_are_too_large_for_one_task(
    spark, like_a_cluster
):
    lineups = [
        ["A", *(f"w{n}" for n in range(30))],
        ["A", "x0", "x1"],
        ["x0", "x1"],
        ["y0", "y1"],
    ]
    community_sizes = set(
        collect_sorted_rows(
            communities(make_network(spark, lineups)), "community_id", "nb_artists"
        )
    )
    assert community_sizes == {("A", 3), ("w0", 30), ("y0", 2)}


def test_pagerank_iterations_use_numeric_ids(spark, stored_steps):
    scores = collect_sorted_rows(
        compute_pagerank(
            make_network(spark, [["a", "b"], ["c", "d", "e"]], max_paired=2)
        )
    )
    assert scores == [
        (artist, 1 + (artist > "b"), pytest.approx(1)) for artist in "abcde"
    ]
    assert column_types(stored_steps["routes"] + stored_steps["scores"]) == {
        "bigint",
        "double",
    }


def test_recommendation_rankings_use_numeric_ids(spark, stored_steps):
    result = collect_sorted_rows(
        suggestions.recommend_partners(make_network(spark, make_edge_case_lineups()))
    )
    assert result == list(expected_recommendations(make_edge_case_lineups(), 5))
    assert column_types(stored_steps["steps"] + stored_steps["readers"]) == {
        "bigint",
        "double",
    }
