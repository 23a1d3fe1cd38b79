import math

import pytest
from tests.support import (
    make_deliveries_df,
    delivery,
    collect_sorted_rows,
    track,
    make_tracks_df,
)
from trackmill.quality.drift import compute_delivery_drift

# Synthetic malformed values, mapped to their expected repaired values.
REPAIR_CASES = {
    "popularity": {"87%": "87", "1e2": "100", "7.07e1": "70"},
    "duration_ms": {"3:41": "221000", "2.33e+05": "233000"},
    "explicit": {"True": "1", "false": "0"},
    "id_artists": dict.fromkeys(
        ["['a','b']", '["a", "b"]', "['a',  'b', ]"], "['a', 'b']"
    ),
    "release_date": {" 1974-02": "1974-02", "17/06/1967": "1967", "c. 1957": "1957"},
    "loudness": {"-7,5": "-7.5"},
    "tempo": {"102.4 bpm": "102.4", "152,465": "152.465"},
}
UNCHANGED_VALUES = {
    "popularity": [None, "", "abc", "85.7", "%", "1e999", "87%\n"],
    "duration_ms": ["3:61", "1:02:03", "2e-3", "9" * 30 + ":00"],
    "id_artists": [None, "", "[]", "a", "['a', 'a']", "Various Artists", "['a b']"],
    "release_date": ["199", "n/a 0", "17/06/67", "1998-02-30"],
    "tempo": ["1,234.5", "fast bpm"],
}


def test_drift_detects_unit_change_and_all_null_column(spark):
    baseline = [track(f"t{n}", popularity=n, tempo=1e300) for n in range(100)]
    drifted = [row | {"duration_ms": "200", "energy": None} for row in baseline]
    deliveries = [
        delivery(n, row, 24 * (n // 100)) for n, row in enumerate([*baseline, *drifted])
    ]
    deliveries += [*deliveries[:30], delivery(999, track(None), 0)]
    result = compute_delivery_drift(
        make_tracks_df(spark, baseline), make_deliveries_df(spark, deliveries)
    )
    actual = {
        (day.day, feature): metrics
        for day, feature, *metrics in collect_sorted_rows(result)
    }

    full_shift_psi = pytest.approx(2 * 100 / 105.5 * math.log(100.5 / 0.5))
    assert actual.pop((3, "duration_ms")) == [
        100,
        100,
        200.0,
        200_000.0,
        full_shift_psi,
    ]
    assert actual.pop((3, "energy")) == [100, 0, None, 0.5, full_shift_psi]
    assert [(metrics[0], metrics[-1]) for metrics in actual.values()] == [
        (100, 0.0)
    ] * 8
