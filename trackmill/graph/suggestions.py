"""Partner recommendations based on two-hop paths in the collaboration network.

Candidates are the artists on a partner's other tracks. A path's ``odds`` are the inverse of its
random-walk probability: the number of other artists on the first track, times the partner's shared
track count, times the number of other artists on the second. Each artist gets exactly the
non-neighbours with the lowest odds, with ties broken by id and the best-connected artists as a
fallback. The same scoring applies regardless of lineup size or artist degree.

Paths are never enumerated. All paths through a given partner or ensemble share one ``ranking`` of
candidates, which is read only as deep as needed to guarantee enough non-neighbours.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    col,
    every,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
)

from trackmill.graph.ensembles import WORD_BITS, Ensembles, word_index
from trackmill.graph.network import Network, NumberedNetwork
from trackmill.operators.ranking import join_top_entries, with_row_index, top_per_group
from trackmill.operators.sets import pairs_within_groups
from trackmill.operators.skew import HotKeys, salted_join
from trackmill.workspace import materialize

_CANDIDATE_ORDER = ["odds", "candidate"]
_ENTRY_COLUMNS = ("ranking", "candidate", "odds")
_LOOKUP_COLUMNS = ("artist_id", "ranking", "factor")
# Ranking ids encode a kind and an owner, except for the global ranking of all artists.
_RANKING_KINDS = ("partners", "members", "guests")
_GLOBAL_RANKING = -1
# Larger than the odds of any two-hop path, so fallback candidates rank last.
_FALLBACK_ODDS = 1e100


def recommend_partners(network: Network, count: int = 5) -> DataFrame:
    """Recommend to each linked artist the top ``count`` linked artists who are not yet partners."""
    numbered = network.numbered
    top_candidates = materialize(_top_non_neighbours(numbered, count), "suggestions")
    id_mapping = numbered.names.toDF("candidate", "suggested_artist_id")
    recommendations = salted_join(
        top_candidates, id_mapping, ["candidate"], spread_by="artist_id"
    )
    return numbered.named(recommendations.drop("candidate"))


def _top_non_neighbours(network: NumberedNetwork, count: int) -> DataFrame:
    """Return each artist's top ``count`` candidates and their ``position``, using integer ids."""
    artists = network.shared_credits.groupBy("artist_id").agg(
        F.count("*").alias("nb_tracks")
    )
    artists = materialize(artists, "linked-artists")
    hot_artists = HotKeys(network.shared_credits, "artist_id")
    min_odds = (
        network.meetings()
        .groupBy("artist_id", "partner")
        .agg(F.min(_other_artist_count()).alias("odds"))
    )
    track_counts = artists.toDF("partner", "nb_tracks")
    edges = materialize(
        salted_join(
            min_odds, track_counts, ["partner"], spread_by="artist_id", hot=hot_artists
        ),
        "steps",
    )
    first_hops = edges.withColumn("factor", col("odds") * col("nb_tracks"))

    entries = [
        edges.select(_ranking_id("partners", "artist_id"), "partner", "odds"),
        artists.select(lit(_GLOBAL_RANKING), "artist_id", 1 / col("nb_tracks")),
    ]
    lookup_dfs = [
        first_hops.select("artist_id", _ranking_id("partners", "partner"), "factor"),
        artists.select("artist_id", lit(_GLOBAL_RANKING), lit(_FALLBACK_ODDS)),
    ]
    if network.ensembles:
        ensemble_entries, ensemble_lookups = _ensemble_candidates(
            network.ensembles, first_hops, artists
        )
        entries = entries + ensemble_entries
        lookup_dfs = lookup_dfs + ensemble_lookups

    degrees = edges.groupBy("artist_id").count()
    lookups = _union_all(lookup_dfs, _LOOKUP_COLUMNS)
    lookups = salted_join(
        lookups, degrees, ["artist_id"], "left", spread_by="ranking", hot=hot_artists
    )
    lookups = lookups.select(
        *_LOOKUP_COLUMNS, (coalesce("count", lit(0)) + 1 + count).alias("depth")
    )
    candidates = _read(
        materialize(lookups, "readers"),
        _union_all(entries, _ENTRY_COLUMNS),
        network.ensembles,
    )

    # Mark existing partners with null odds so that they are excluded even if a path reaches them.
    non_neighbours = (
        candidates.select(
            "artist_id", "candidate", (col("factor") * col("odds")).alias("odds")
        )
        .union(edges.select("artist_id", "partner", lit(None)))
        .groupBy("artist_id", "candidate")
        .agg(
            F.min("odds").alias("odds"), every(col("odds").isNotNull()).alias("is_new")
        )
        .filter(col("is_new") & (col("artist_id") != col("candidate")))
    )
    top_candidates = top_per_group(
        non_neighbours, ["artist_id"], _CANDIDATE_ORDER, count
    )
    return top_candidates.select("artist_id", "position", "candidate")


def _ensemble_candidates(
    ensembles: Ensembles, first_hops: DataFrame, artists: DataFrame
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return the ranking entries and lookups for paths where one or both tracks are ensembles."""
    members = ensembles.credits.select("id", col("artist_id").alias("partner"))
    neighbours = salted_join(
        first_hops, members, ["partner"], spread_by="artist_id"
    ).groupBy("id", "artist_id")
    neighbours = materialize(neighbours.agg(F.min("factor").alias("factor")), "guests")

    by_circle = ensembles.circle_of.join(artists, "artist_id").groupBy("circle")
    min_track_counts = by_circle.agg(F.min("nb_tracks").alias("nb_tracks"))
    ensemble_pairs = (
        pairs_within_groups(
            ensembles.tracks.join(min_track_counts, "circle"), "circle", "id"
        )
        .groupBy("id", "partner")
        .agg(F.min(_other_artist_count() * col("nb_tracks")).alias("factor"))
    )
    circle_lookups = (
        salted_join(ensembles.tracks, ensemble_pairs, ["id"], spread_by="circle")
        .groupBy("circle", _ranking_id("members", "partner").alias("ranking"))
        .agg(F.min("factor").alias("factor"))
        .union(
            ensembles.tracks.select(
                "circle", _ranking_id("guests", "id"), _other_artist_count()
            )
        )
    )
    entries = [
        ensembles.credits.select(
            _ranking_id("members", "id"), "artist_id", _other_artist_count()
        ),
        neighbours.select(_ranking_id("guests", "id"), "artist_id", "factor"),
    ]
    member_lookups = salted_join(
        ensembles.circle_of, circle_lookups, ["circle"], spread_by="artist_id"
    )
    neighbour_lookups = neighbours.select(
        "artist_id", _ranking_id("members", "id"), "factor"
    )
    return entries, [neighbour_lookups, member_lookups.select(*_LOOKUP_COLUMNS)]


def _read(
    lookups: DataFrame, entries: DataFrame, ensembles: Ensembles | None
) -> DataFrame:
    """Join each lookup to its ranking's top ``depth`` entries outside the artist's ensembles."""
    if not ensembles:
        return join_top_entries(
            lookups, entries, ["ranking"], _CANDIDATE_ORDER, spread_by="artist_id"
        )
    circles = ensembles.partner_counts()
    lookups = salted_join(lookups, circles, ["artist_id"], "left", spread_by="ranking")
    lookups = materialize(lookups, "placed-readers")
    member_lookups, other_lookups = (
        lookups.filter(col("circle").isNull() == is_null) for is_null in (False, True)
    )
    eligible_entries = _top_entries_outside_circles(member_lookups, entries, ensembles)
    member_candidates = join_top_entries(
        member_lookups,
        eligible_entries,
        ["circle", "ranking"],
        _CANDIDATE_ORDER,
        spread_by="artist_id",
    )
    return member_candidates.unionByName(_read(other_lookups, entries, None))


def _top_entries_outside_circles(
    member_lookups: DataFrame, entries: DataFrame, ensembles: Ensembles
) -> DataFrame:
    """Return the top entries outside each circle, filtering once per circle, not per artist."""
    group_keys = ["circle", "ranking"]
    ranked = with_row_index(entries, ["ranking", *_CANDIDATE_ORDER]).drop("total")
    index_bounds = ranked.groupBy("ranking").agg(F.min("row_index"), F.max("row_index"))
    scan_ranges = member_lookups.groupBy(*group_keys, "nb_partners").agg(
        F.max("depth").alias("depth")
    )
    scan_ranges = salted_join(
        scan_ranges,
        index_bounds.toDF("ranking", "first", "last"),
        ["ranking"],
        spread_by="circle",
    )
    last_index = least("last", col("first") + col("nb_partners") + col("depth"))
    scan_ranges = materialize(
        scan_ranges.withColumn("last", last_index), "circle-readings"
    )

    ranked_artists = ranked.withColumnRenamed("candidate", "artist_id")
    word_start = col("word") * WORD_BITS
    bit_indices = sequence(
        greatest(word_start, "first"), least(word_start + WORD_BITS - 1, "last")
    )
    running_count = F.sum(size("free")).over(
        Window.partitionBy(*group_keys).orderBy("word")
    )
    eligible_indices = (
        scan_ranges.withColumn(
            "word", explode(sequence(word_index("first"), word_index("last")))
        )
        .join(
            ensembles.bitmaps(ranked_artists, ["ranking"], scan_ranges),
            [*group_keys, "word"],
            "left",
        )
        .fillna(0, "bits")
        .filter(col("bits") != -1)
        .withColumn(
            "free",
            F.filter(
                bit_indices, lambda index: bit_get("bits", index % WORD_BITS) == 0
            ),
        )
        .withColumn("nb_before", running_count - size("free"))
        .filter(col("nb_before") < col("depth"))
        .select(
            *group_keys, explode(F.slice("free", 1, col("depth") - col("nb_before")))
        )
    )
    eligible_indices = materialize(
        eligible_indices.toDF(*group_keys, "row_index"), "free-places"
    )
    eligible_entries = salted_join(
        eligible_indices, ranked.drop("ranking"), ["row_index"], spread_by="circle"
    )
    return eligible_entries.drop("row_index")


def _other_artist_count() -> Column:
    return (col("nb_artists") - 1).cast("double")


def _ranking_id(kind: str, owner_column: str) -> Column:
    return col(owner_column) * len(_RANKING_KINDS) + _RANKING_KINDS.index(kind)


def _union_all(dfs: list[DataFrame], column_names: tuple[str, ...]) -> DataFrame:
    return reduce(DataFrame.union, dfs).toDF(*column_names)
