"""Test data builders and DataFrame assertion helpers."""

import csv
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackmill import schemas
from trackmill.catalogue.tracks import valid_tracks
from trackmill.marts.definitions import DECIMALS

START_TIME = datetime(2024, 3, 2)


def timestamp_at(hours):
    return START_TIME + timedelta(hours=hours)


def track(track_id, artists=("a",), **values):
    """Build a raw track row from valid defaults, overridden by ``values``."""
    defaults = {
        "id": track_id,
        "name": f"Song {track_id}",
        "popularity": 50,
        "duration_ms": 200_000,
        "explicit": 0,
        "id_artists": list(artists),
        "release_date": "1994-05-06",
        "danceability": 0.5,
        "energy": 0.5,
        "loudness": -8.0,
        "acousticness": 0.2,
        "valence": 0.6,
        "tempo": 120.0,
    }
    return {
        name: None if value is None else str(value)
        for name, value in (defaults | values).items()
    }


def artist(artist_id, genres=("pop",), **values):
    genres_str = (
        genres if genres is None or isinstance(genres, str) else str(list(genres))
    )
    defaults = {
        "name": f"Act {artist_id}",
        "followers": 100.0,
        "popularity": 40,
        "genres": genres_str,
    }
    return {"id": artist_id} | defaults | values


def delivery(delivery_id, row, exported_hour, received_hour=None):
    """Build a delivery record for a track row, with times given in hours after ``START_TIME``."""
    timestamps = {
        "exported_at": timestamp_at(exported_hour),
        "received_at": timestamp_at(received_hour or exported_hour),
    }
    return {"delivery_id": delivery_id} | timestamps | row


def update(update_id, row, changed_hour):
    return {"update_id": update_id, "changed_at": timestamp_at(changed_hour)} | row


def arrow_table(rows, schema):
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def frame(spark, rows, schema):
    """Create a DataFrame from dicts or tuples, using Arrow to avoid Python worker tasks."""
    return spark.createDataFrame(arrow_table(rows, schema), StructType.fromDDL(schema))


def write_parquet(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)


def write_tables(folder, tracks=(), artists=(), deliveries=(), updates=()):
    """Write the input tables to ``folder`` as Parquet and return its path."""
    write_parquet(folder / "tracks.parquet", tracks, schemas.TRACKS_SCHEMA)
    write_parquet(folder / "artists.parquet", artists, schemas.ARTISTS_SCHEMA)
    write_parquet(
        folder / "track_deliveries.parquet", deliveries, schemas.TRACK_DELIVERIES_SCHEMA
    )
    write_parquet(
        folder / "artist_updates.parquet", updates, schemas.ARTIST_UPDATES_SCHEMA
    )
    return str(folder)


def write_track_csv(path, rows, columns=schemas.TRACK_COLUMNS):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, columns)
        writer.writeheader()
        writer.writerows(rows)


def make_tracks_df(spark, rows):
    return frame(spark, rows, schemas.TRACKS_SCHEMA)


def make_valid_tracks_df(spark, rows):
    return valid_tracks(make_tracks_df(spark, rows))


def make_artists_df(spark, rows):
    return frame(spark, rows, schemas.ARTISTS_SCHEMA)


def make_deliveries_df(spark, rows):
    return frame(spark, rows, schemas.TRACK_DELIVERIES_SCHEMA)


def make_updates_df(spark, rows):
    return frame(spark, rows, schemas.ARTIST_UPDATES_SCHEMA)


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def assert_same_rows(actual, expected, columns=()):
    """Assert that the rows are equal as multisets, comparing doubles with a 1e-9 tolerance.

    Rounded feature means in ``columns`` may differ by one unit in the last decimal place in a few
    rows, because floating-point summation order determines how halfway values are rounded.
    """
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    rounding_units = {
        index: 10 ** -DECIMALS[name]
        for index, name in enumerate(columns)
        if name in DECIMALS and "popularity" not in name
    }
    num_rounding_diffs = 0
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for index, (left, right) in enumerate(
            zip(actual_row, expected_row, strict=True)
        ):
            if not (isinstance(left, float) and isinstance(right, float)):
                assert left == right, (actual_row, expected_row)
            elif index in rounding_units and math.isclose(
                abs(left - right), rounding_units[index], rel_tol=1e-6
            ):
                num_rounding_diffs += 1
            elif not (math.isnan(left) and math.isnan(right)):
                assert math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9), (
                    actual_row,
                    expected_row,
                )
    assert num_rounding_diffs <= 1 + len(actual) * len(rounding_units) // 20


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    expected = run_sql(sql, data_dir)
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected), df.columns)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df, column):
    """Execute ``df`` and count the rows written by shuffles that include ``column``."""

    def count_in_subtree(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        num_rows = sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )
        if (
            node_type == "ShuffleExchangeExec"
            and f"{column}:" in node.schema().catalogString()
        ):
            num_rows += node.metrics().apply("shuffleRecordsWritten").value()
        return num_rows

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def _to_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


def _sort_rows(rows):
    """Sort by non-float columns first so that floating-point error does not misalign rows."""
    rows = list(rows)
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        values = [
            row[index]
            for index in sorted(range(len(row)), key=float_indices.__contains__)
        ]
        return [
            (value is None, value != value, value if value == value else 0)
            for value in values
        ]

    return sorted(rows, key=sort_key)
