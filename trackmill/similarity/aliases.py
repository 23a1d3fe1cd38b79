"""Entity resolution for ids that refer to the same artist under different spellings.

Two names are similar if they are equal after normalizing case, accents, spacing and punctuation, or
differ by one deleted, inserted, substituted or moved character. Similar names only make a candidate
pair, since different artists often share a name. The ids are linked if their *traits* (genres and
sets of track collaborators) support the match.

The clusters are the same as those from scoring every pair of similar names. Ids with identical raw
names and traits share one representative, and representatives are compared only if they could
match, which avoids an all-pairs comparison for very common names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    overlay,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from trackmill.catalogue.artists import deduplicate_artists
from trackmill.catalogue.links import artist_genres
from trackmill.functions.ordering import descending
from trackmill.functions.text import folded_name
from trackmill.operators.components import connected_components
from trackmill.operators.dedupe import first_per_key
from trackmill.operators.sieve import bloom_join_filter
from trackmill.operators.skew import HotKeys, salted_join
from trackmill.workspace import materialize

# Weights of the match signals, and the minimum score needed to link two ids.
SAME_NAME, ONE_TYPO, RESPELLED_WORDS = 2, 1, 1
LIKE_GENRES = 2
NO_COMMON_GENRE = -2
SAME_COMPANY = 2
MIN_MATCH_SCORE = 3
# Maximum fraction of a name that a typo may affect; above it, one edit means a different name.
MAX_TYPO_RATIO = 0.15
# Minimum Jaccard index for two genre sets to count as similar.
MIN_GENRE_OVERLAP = 0.5
# Collaborators shared by more than this fraction of all artists, such as stars, carry no signal.
MAX_COLLABORATOR_SHARE = 0.001
# Variants up to this length are built as strings and hashed. Affects the plan, not the results.
_MAX_SHORT_NAME_LENGTH = 64


def resolve_artist_aliases(
    artists: DataFrame, credits: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Map each id of an artist with multiple ids to that artist's canonical id.

    The canonical id is the one with the most tracks, then the most followers. Pass the hot track
    ids of ``credits`` as ``hot_keys`` if they are already known.
    """
    normalized = deduplicate_artists(artists).select(
        col("id").alias("artist_id"),
        col("name").alias("artist_name"),
        "followers",
        folded_name(col("name")).alias("folded"),
    )
    artist_names = materialize(normalized, "acts").filter(col("folded") != "")
    credits = materialize(
        _hash_collaborators(credits, hot_keys or HotKeys(credits, "id")), "credits"
    )
    blocking_keys = materialize(_build_blocking_keys(artist_names), "alike")
    # Nearly all name variants are unique, so most ids can skip trait computation.
    is_candidate = bloom_join_filter("artist_id", blocking_keys.select("artist_id"))
    traits = _build_traits(artists, credits, artist_names.count(), is_candidate)
    artist_names = artist_names.filter(is_candidate)
    credits = credits.filter(is_candidate)
    edges = _build_alias_edges(artist_names, blocking_keys, traits)

    labels = connected_components(edges).withColumnRenamed("node", "artist_id")
    track_counts = credits.groupBy("artist_id").agg(count("*").alias("nb_tracks"))
    members = artist_names.join(labels, "artist_id").join(
        track_counts, "artist_id", "left"
    )
    members = materialize(members.fillna(0, "nb_tracks").drop("folded"), "aliases")
    order = [descending("nb_tracks"), descending("followers"), "artist_id"]
    canonical = first_per_key(members, ["label"], order, nb_ids=count("*")).select(
        "label",
        col("artist_id").alias("canonical_id"),
        col("artist_name").alias("canonical_name"),
        "nb_ids",
    )
    return salted_join(members, canonical, ["label"], spread_by="artist_id").select(
        "artist_id",
        "artist_name",
        "nb_tracks",
        "canonical_id",
        "canonical_name",
        "nb_ids",
    )


def _build_blocking_keys(artist_names: DataFrame) -> DataFrame:
    """Return each ``artist_id`` with the blocking keys (``spelling``) it shares with other ids.

    Ids with the same name already share the full-name key, so a deletion variant is kept only if
    different names produce it.
    """
    long_variants = materialize(
        _hash_long_name_variants(artist_names), "long-spellings"
    )
    variants = _hash_short_name_variants(artist_names).unionByName(
        long_variants, allowMissingColumns=True
    )
    is_needed = (F.min("cut") < F.max("cut")) | (count_if(col("cut").isNull()) > 0)
    flagged = variants.groupBy("spelling").agg(
        ((count("*") > 1) & is_needed).alias("is_shared")
    )
    shared_keys = flagged.filter("is_shared").select("spelling")
    shared_keys = materialize(shared_keys, "shared-spellings")
    prefiltered = variants.drop("cut").filter(
        bloom_join_filter("spelling", shared_keys)
    )
    return salted_join(prefiltered, shared_keys, ["spelling"], spread_by="artist_id")


def _build_alias_edges(
    artist_names: DataFrame, blocking_keys: DataFrame, traits: DataFrame
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all matching pairs."""
    traits = materialize(traits.join(blocking_keys, "artist_id", "left_semi"), "traits")
    trait_stats = traits.groupBy("artist_id").agg(
        count_if("is_genre").alias("nb_genres"),
        bit_xor(xxhash64("trait")).alias("trait_set"),
    )
    candidates = artist_names.join(blocking_keys, "artist_id", "left_semi").join(
        trait_stats, "artist_id", "left"
    )
    profile = struct(
        coalesce("nb_genres", lit(0)).alias("nb_genres"),
        xxhash64("artist_name").alias("written"),
        xxhash64("folded").alias("folded"),
        col("artist_name").rlike(r"\S\s+\S").alias("has_words"),
        "artist_id",
    )
    signature = struct(xxhash64("artist_name").alias("written"), "trait_set").alias(
        "kind"
    )
    profiles = materialize(
        candidates.select("artist_id", profile.alias("own"), signature), "suspects"
    )
    first_profiles = materialize(
        profiles.groupBy("kind").agg(F.min("own").alias("first")), "kinds"
    )
    duplicates = salted_join(profiles, first_profiles, ["kind"], spread_by="artist_id")
    duplicates = materialize(
        _select_candidate_pairs(duplicates, col("first"), col("own")), "twins"
    )

    representatives = first_profiles.select(
        "first.artist_id", col("first").alias("own")
    )
    pairs = (
        _find_shared_trait_pairs(representatives, blocking_keys, traits)
        .unionByName(_find_name_variant_pairs(representatives, traits))
        .unionByName(first_per_key(duplicates, ["a"], ["b"]))
    )
    pairs = materialize(pairs.distinct(), "candidates")
    overlap = (
        pairs.join(traits.withColumnRenamed("artist_id", "a"), "a")
        .join(traits.withColumnRenamed("artist_id", "b"), ["b", "trait"], "left_semi")
        .groupBy("a", "b")
        .agg(count_if("is_genre").alias("nb_common"), count("*").alias("nb_traits"))
    )
    scored = (
        pairs.join(overlap, ["a", "b"], "left")
        .fillna(0)
        .withColumn("points", _compute_match_score())
    )
    matches = scored.filter(col("points") >= MIN_MATCH_SCORE)
    # Keep only the best match for an id without genres, or it could merge two same-name artists.
    has_genres = col("own.nb_genres") > 0
    anchor_genre_count = col("anchor.nb_genres")
    without_genres = matches.filter(~has_genres).withColumn(
        "their_genres", anchor_genre_count
    )
    order = [descending("points"), descending("their_genres"), "b"]
    best_matches = first_per_key(without_genres, ["a"], order, ["a", "b"])
    edges = (
        matches.filter(has_genres & (anchor_genre_count > 0))
        .select("a", "b")
        .union(best_matches)
    )
    edges = materialize(edges, "alias-links")
    # A representative's matches also apply to its duplicates.
    duplicate_edges = salted_join(
        duplicates, edges.select("a").distinct(), ["a"], spread_by="b"
    )
    return edges.union(duplicate_edges.select("a", "b"))


def _find_shared_trait_pairs(
    profiles: DataFrame, blocking_keys: DataFrame, traits: DataFrame
) -> DataFrame:
    """Return all pairs within a block that share a collaborator set or may have similar genres.

    Uses prefix filtering: similar genre sets share at least
    ``n = ceil(MIN_GENRE_OVERLAP * nb_genres)`` genres, so the rarest shared genre is not among the
    ``n - 1`` most frequent genres of either id.
    """
    genres = traits.filter("is_genre")
    genre_counts = materialize(genres.groupBy("trait").count(), "genre-counts")
    rank = row_number().over(
        Window.partitionBy("artist_id").orderBy(desc("count"), "trait")
    )
    genres_with_counts = salted_join(
        genres, genre_counts, ["trait"], spread_by="artist_id"
    )
    profile_traits = materialize(
        genres_with_counts.withColumn("place", rank)
        .unionByName(traits.filter("NOT is_genre"), allowMissingColumns=True)
        .join(profiles, "artist_id")
        .filter(
            ~col("is_genre")
            | (col("place") >= MIN_GENRE_OVERLAP * col("own.nb_genres"))
        )
        .join(blocking_keys, "artist_id")
        .select("spelling", "trait", "own"),
        "trait-holders",
    )
    anchors = profile_traits.withColumnRenamed("own", "anchor")
    joined = salted_join(
        profile_traits, anchors, ["spelling", "trait"], spread_by="own"
    )
    return _select_candidate_pairs(joined, col("own"), col("anchor"))


def _find_name_variant_pairs(profiles: DataFrame, traits: DataFrame) -> DataFrame:
    """Pair each id with up to three anchors per normalized name and per (normalized name, genre).

    Ranked by genre count, the anchors are the top id, the top id with a different raw name, and the
    top id with a multi-word name. A spelling variant only requires different raw names, one of them
    multi-word, so these anchors connect all variants within a genre and include the best match for
    an id without genres.
    """
    join_keys = ["folded", "trait"]
    profile_traits = profiles.join(
        traits.filter("is_genre").drop("is_genre"), "artist_id"
    )
    profile_traits = profile_traits.unionByName(profiles.withColumn("trait", lit(0)))
    profile_traits = materialize(
        profile_traits.select("own.folded", "trait", "own"), "name-holders"
    )
    profile = col("own")

    def select_top_profile(condition: Column) -> Column:
        return F.min(
            when(
                condition, struct(-profile["nb_genres"], profile["artist_id"], profile)
            )
        )["own"]

    first_anchors = profile_traits.groupBy(*join_keys).agg(
        select_top_profile(lit(True)).alias("first"),
        select_top_profile(profile["has_words"]).alias("worded"),
    )
    with_anchors = salted_join(
        profile_traits,
        materialize(first_anchors, "first-anchors"),
        join_keys,
        spread_by="own",
    )
    second_anchor = select_top_profile(profile["written"] != col("first.written"))
    anchors = with_anchors.groupBy(*join_keys).agg(
        array_compact(array(F.min("first"), second_anchor, F.min("worded"))).alias(
            "anchors"
        )
    )
    joined = salted_join(
        profile_traits, materialize(anchors, "anchors"), join_keys, spread_by="own"
    )
    return _select_candidate_pairs(joined, profile, explode("anchors"))


def _select_candidate_pairs(
    df: DataFrame, profile: Column, anchor: Column
) -> DataFrame:
    """Select profile pairs (``own``, ``anchor``) and their ids (``a``, ``b``), minus self-pairs."""
    return (
        df.select(profile.alias("own"), anchor.alias("anchor"))
        .withColumns({"a": col("own.artist_id"), "b": col("anchor.artist_id")})
        .filter(col("a") != col("b"))
    )


def _compute_match_score() -> Column:
    profile = col("own")
    anchor = col("anchor")
    intersection_size = col("nb_common")
    same_name = profile["folded"] == anchor["folded"]
    is_respelled = (profile["written"] != anchor["written"]) & (
        profile["has_words"] | anchor["has_words"]
    )
    both_have_genres = (profile["nb_genres"] > 0) & (anchor["nb_genres"] > 0)
    union_size = profile["nb_genres"] + anchor["nb_genres"] - intersection_size
    signals = [
        (same_name, SAME_NAME),
        (~same_name, ONE_TYPO),
        (same_name & is_respelled, RESPELLED_WORDS),
        (
            both_have_genres & (intersection_size >= MIN_GENRE_OVERLAP * union_size),
            LIKE_GENRES,
        ),
        (both_have_genres & (intersection_size == 0), NO_COMMON_GENRE),
        (col("nb_traits") > intersection_size, SAME_COMPANY),
    ]
    return sum(condition.cast("int") * weight for condition, weight in signals)


def _hash_collaborators(credits: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return each credit's ``artist_id`` and a ``trait`` hash of its collaborators, or null."""
    artist_hash = xxhash64("artist_id")
    if hot_keys.hashes:
        lineup_hashes = credits.groupBy("id").agg(bit_xor(artist_hash).alias("line_up"))
        with_lineup = salted_join(
            credits, lineup_hashes, ["id"], spread_by="artist_id", hot=hot_keys
        )
    else:
        with_lineup = credits.withColumn(
            "line_up", bit_xor(artist_hash).over(Window.partitionBy("id"))
        )
    collaborator_hash = col("line_up").bitwiseXOR(artist_hash)
    return with_lineup.select(
        "artist_id", when(collaborator_hash != 0, collaborator_hash).alias("trait")
    )


def _build_traits(
    artists: DataFrame, credits: DataFrame, num_artists: int, is_candidate: Column
) -> DataFrame:
    """Return hashes of each candidate's normalized genres and per-track collaborator sets."""
    normalized_genre = regexp_replace(lower("genre"), r"[^\p{L}\p{N},]", "")
    candidates = artists.withColumn("artist_id", col("id")).filter(is_candidate)
    genres = artist_genres(candidates).withColumn(
        "genre", explode(split(normalized_genre, ","))
    )
    genres = genres.filter(col("genre") != "").select(
        "artist_id", xxhash64("genre"), lit(True)
    )

    collaborations = materialize(credits.dropna(subset="trait").distinct(), "company")
    trait_counts = collaborations.groupBy("trait").count()
    trait_counts = trait_counts.filter(
        col("count").between(2, 2 + MAX_COLLABORATOR_SHARE * num_artists)
    )
    collaborator_traits = salted_join(
        collaborations.filter(is_candidate),
        trait_counts,
        ["trait"],
        spread_by="artist_id",
    )
    traits = genres.distinct().union(
        collaborator_traits.select("artist_id", "trait", lit(False))
    )
    return traits.toDF("artist_id", "trait", "is_genre")


def _hash_short_name_variants(artist_names: DataFrame) -> DataFrame:
    """Hash each short normalized name and its single-character deletion variants.

    ``cut`` encodes the deleted character and its position, and is null for the full name.
    """
    length = F.length("folded")
    position = col("place")
    char, next_char = (substring("folded", position + offset, 1) for offset in (0, 1))
    shortened = overlay("folded", lit(""), position, lit(1))
    variant = when(position == 0, col("folded")).otherwise(shortened)
    # Deleting any character of a repeated run gives the same variant, so only delete the last.
    is_deletable = _may_be_typo(char, length) & (char != next_char)
    deletion_code = when(
        position > 0, F.ascii(char) * (_MAX_SHORT_NAME_LENGTH + 1) + position
    )
    return (
        artist_names.filter(length <= _MAX_SHORT_NAME_LENGTH + 1)
        .withColumn("place", explode(sequence(lit(0), length)))
        .filter(
            when(position == 0, length <= _MAX_SHORT_NAME_LENGTH).otherwise(
                is_deletable
            )
        )
        .select(
            "artist_id", xxhash64(variant).alias("spelling"), deletion_code.alias("cut")
        )
    )


def _hash_long_name_variants(artist_names: DataFrame) -> DataFrame:
    """Hash the name variants that are too long for :func:`_hash_short_name_variants`.

    Each hash is the XOR of the (character, position) hashes, so all variants of a name can be
    derived from two running XORs in time linear in the name's length.
    """
    long_names = artist_names.filter(F.length("folded") > _MAX_SHORT_NAME_LENGTH)
    chars = long_names.repartition("artist_id").select(
        "artist_id",
        F.length("folded").alias("length"),
        posexplode(regexp_extract_all("folded", lit("."), 0)).alias("place", "letter"),
    )
    running_window = Window.partitionBy("artist_id").orderBy("place")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    char_hash, shifted_hash = (
        xxhash64("letter", col("place") - offset) for offset in (0, 1)
    )
    prefix_hash = bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(running_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(full_window))
    )
    is_long_variant = col("length") - 1 > _MAX_SHORT_NAME_LENGTH
    is_deletable = _may_be_typo(col("letter"), col("length")) & is_long_variant
    variants = array(
        when(col("place") == 0, bit_xor(char_hash).over(full_window)),
        when(is_deletable, prefix_hash.bitwiseXOR(suffix_hash)),
    )
    hashed = chars.withColumn("spellings", variants)
    return (
        hashed.select("artist_id", explode("spellings").alias("spelling"))
        .dropna()
        .distinct()
    )


def _may_be_typo(char: Column, length: Column) -> Column:
    return (MAX_TYPO_RATIO * length >= 1) & ~char.between("0", "9")
