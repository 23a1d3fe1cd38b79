import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.support import frame, session_settings
from trackmill.functions import dates, lists, numbers, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Assert that an expression maps each key of a dict to its value, with ANSI mode on and off."""

    def assert_cases(expression, cases, input_type="string"):
        input_df = frame(spark, [(value,) for value in cases], f"x {input_type}")
        with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
            assert dict(input_df.select("x", expression(col("x"))).collect()) == cases

    return assert_cases


def test_integer_parsing_trims_whitespace_and_truncates_fractions(check):
    valid = {
        "85": 85,
        " 85 ": 85,
        "\t85\n": 85,
        "85.7": 85,
        "85.": 85,
        "+7": 7,
        "-0.9": 0,
    }
    invalid = [
        None,
        "",
        " ",
        "abc",
        "1e2",
        ".5",
        "1.2.3",
        "8 5",
        "3:41",
        "٣",
        "3000000000",
    ]
    check(numbers.read_integer, valid | dict.fromkeys(invalid))


def test_bigint_parsing_returns_null_on_overflow(check):
    cases = {"3000000000": 3_000_000_000, str(2**63 - 1): 2**63 - 1, str(2**63): None}
    check(lambda x: numbers.read_integer(x, "bigint"), cases)


def test_decimal_parsing_rejects_non_finite_and_malformed_values(check):
    valid = {"0.73": 0.73, " .5 ": 0.5, "5.": 5.0, "2.5e-05": 2.5e-05, "-1E3": -1000.0}
    invalid = [
        None,
        "",
        ".",
        "0,73",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "1f",
        "1d",
        "0x1p3",
    ]
    invalid += ["9" * 400, "1.2.3"]
    check(numbers.read_decimal, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("bands", [5, 20])
def test_boundary_value_falls_in_upper_bucket(check, bands):
    boundaries = {i / bands: i for i in range(bands)}
    just_below = {math.nextafter(i / bands, 0): i - 1 for i in range(1, bands + 1)}
    check(
        lambda x: numbers.bucketize_unit_interval(x, bands),
        boundaries | just_below | {1.0: bands - 1},
        "double",
    )


def test_split_list_does_not_trim_items(check):
    cases = {
        None: None,
        "": [""],
        "[]": [""],
        "['a', 'b', 'a']": ["a", "b", "a"],
        "['a','b']": ["a,b"],
        "['a',  'b']": ["a", " b"],
        "['a', ]": ["a", ""],
        "['a',' b']": ["a", "b"],
        """["rock'n'roll", 'pop']""": ['"rocknroll"', "pop"],
    }
    check(lists.split_list, cases)


def test_validates_and_parses_list_literals(check):
    long_list = str([f"item {number}" for number in range(20_000)])
    valid = ["[]", "['a']", """[ 'a' , "b's" , ]""", "['a\\']", "['a\nb']", long_list]
    invalid = [
        "",
        "a",
        "['a'",
        "[,]",
        "['a',,]",
        "['a' 'b']",
        "['it's']",
        " ['a']",
        "['a']\n",
    ]
    check(
        lists.is_proper_list, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )
    check(
        lists.quoted_values,
        {"""['a, b', "it's", '', '[x]']""": ["a, b", "it's", "[x]"]},
    )


def test_year_to_decade_truncates_toward_zero(check):
    cases = {
        "1929-12": 1920,
        " 1998": 190,
        "12.03.1998": 10,
        "-015": -10,
        "-005": 0,
        "n/a 0": None,
    }
    check(lambda x: dates.year_to_decade(dates.release_year(x)), cases)


def test_classifies_date_formats(check):
    valid = {
        "1998": "year",
        "1998-02": "month",
        "2000-02-29": "day",
        "1582-10-10": "day",
    }
    impossible = dict.fromkeys(
        ["0000", "1998-00", "1998-13", "1900-02-29"], "impossible"
    )
    other = dict.fromkeys([" 1998", "1998\n", "19980201", "1998-2-1", "1998-"], "other")
    check(dates.date_form, valid | impossible | other)


def test_hour_start_ignores_session_timezone_dst_gap(check):
    cases = {
        datetime(2024, 3, 10, 2, 30, 15, 999): datetime(2024, 3, 10, 2),
        None: None,
    }
    check(dates.hour_start, cases, "timestamp_ntz")


def test_base_title_normalizes_text_and_strips_suffixes(check):
    cases = {
        "  Blue   Moon - Live (1999)": "blue moon",
        "Blue Moon (Take 2) - Mono": "blue moon",
        "CAFÉ": "café",
        "Semi-Final(e)": "semi-final(e)",
        "a\tb": "a\tb",
        " (Intro)": "",
    }
    check(text.base_title, cases)


def test_normalizes_names(check):
    cases = {
        " The  Béa & Co. ": "beaandco",
        "STRASSE": "strasse",
        "Straße": "strasse",
        "!!": "",
    }
    check(text.folded_name, cases | {"Theo": "theo", None: None})
