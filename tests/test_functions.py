from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargeatlas.functions import instants, labels, parsing, ratios, text
from chargeatlas.functions.sphere import has_valid_coordinates
from chargeatlas.session import session_settings
from tests.support import at, make_df


def evaluate(spark, schema, rows, column):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return make_df(spark, schema, rows).select(column).toArrow().column(0).to_pylist()


def check(spark, schema, column, cases):
    assert dict(zip(cases, evaluate(spark, schema, cases, column))) == cases


def test_rates_are_rounded_to_six_decimals_before_scaling(spark):
    cases = {
        (700, 830_000): 84.3,
        (568, 643_816): 88.2,
        (20_852, 39_356_104): 53.0,
        (72_000, 3_104_817): 2319.0,
        (1, 2_000_000): 0.1,
        (-1, 2_000_000): -0.1,
        (5, 0): None,
        (None, 5): None,
    }
    check(spark, "a long, b long", ratios.scaled_ratio("a", "b", 100_000, 2), cases)


def test_double_rounding_differs_from_single_rounding(spark):
    just_below_midpoint = (1_499_996, 10_000_000)
    check(
        spark,
        "a long, b long",
        ratios.scaled_ratio("a", "b"),
        {just_below_midpoint: 0.2},
    )
    rounded_once = ratios.rounded_quotient("a", "b", 1).cast("double")
    check(
        spark,
        "a long, b long",
        rounded_once,
        {just_below_midpoint: 0.1, (3, 20): 0.2, (1, 0): None},
    )


def _round_half_away_from_zero(value, digits):
    unscaled = int(abs(value) * 10**digits + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**digits)


_INTEGERS = st.integers(-(2**63), 2**63 - 1) | st.integers(-50, 50)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(_INTEGERS, _INTEGERS.filter(bool)), min_size=100, max_size=100)
)
def test_scaled_ratio_is_exact_for_any_int64(spark, pairs):
    expected = [
        float(
            _round_half_away_from_zero(
                _round_half_away_from_zero(Fraction(*pair), 6) * 100, 1
            )
        )
        for pair in pairs
    ]
    assert (
        evaluate(spark, "a long, b long", pairs, ratios.scaled_ratio("a", "b", 100))
        == expected
    )


def test_chart_ratios_and_growth(spark):
    ratio_cases = {(1, 3): 33.3, (1, 16): 6.3, (1, 0): 0.0, (1, None): 0.0}
    check(spark, "a long, b long", ratios.ratio_or_zero("a", "b", 100), ratio_cases)
    growth_cases = {(4, 3): 33, (19, 4): 375, (9, 8): 13, (3, 0): None, (3, None): None}
    check(spark, "a long, b long", ratios.growth_percent("a", "b"), growth_cases)


def test_compact_number(spark):
    cases = {
        4_506_800.0: "4.51M",
        1_005_000.0: "1.01M",
        1_000_000.0: "1.00M",
        999_999.0: "1000.0k",
        86_850.0: "86.9k",
        1_000.0: "1.0k",
        999.9: "999.9",
        50.0: "50",
        0.0: "0",
        None: None,
    }
    check(spark, "a double", labels.compact_number("a"), cases)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (labels.region_label, {"NE": "Northeast", "ne": "ne", None: None}),
        (labels.iso_subdivision, {"AA": "US-AA", None: None}),
        (text.normalize_key, {" río ": "RÍO", "a\t": "A\t", "a\xa0": "A\xa0"}),
        (text.strip_white_space, {" \ta b\r\n": "a b", "": "", None: None}),
        (text.pad_fips, {"6": "06", "": "00", "123": "123", None: None}),
        (
            text.split_connectors,
            {" A\t B A ": ["A", "B", "A"], "A\xa0B": ["A\xa0B"], None: []},
        ),
        (
            parsing.parse_integer,
            {
                " -007 ": -7,
                str(-(2**63)): -(2**63),
                str(2**63): None,
                "2.0": None,
                "٣": None,
            },
        ),
        (
            parsing.parse_decimal,
            {
                "+.5E1": 5.0,
                "5.": 5.0,
                "1f": None,
                "1e": None,
                ".": None,
                "1-2": None,
                "inf": None,
            },
        ),
        (
            parsing.parse_date,
            {
                " 2024-02-29": date(2024, 2, 29),
                **dict.fromkeys(["2023-02-29", "0000-01-01", "2024"]),
            },
        ),
    ],
)
def test_text_functions(spark, function, cases):
    check(spark, "a string", function("a"), cases)


def test_connector_lists_round_trip_through_json(spark):
    encoded = text.connectors_to_json(text.split_connectors("a"))
    check(spark, "a string", encoded, {'CCS "X"': r'["CCS","\"X\""]', None: "[]"})
    check(
        spark,
        "a string",
        text.connectors_from_json(encoded),
        {'CCS "X"': ["CCS", '"X"']},
    )
    check(spark, "a string", text.connectors_from_json("a"), {"[": [], None: []})
    check(spark, "a array<string>", text.connectors_to_json("a"), {None: "[]"})


def test_first_non_empty(spark):
    cases = {("x", "y"): "x", ("", "y"): "y", (None, ""): "", ("", None): None}
    check(spark, "a string, b string", text.first_non_empty("a", "b"), cases)


def test_timestamp_functions_ignore_session_time_zone(spark):
    utc_strings = [
        "2026-03-08 02:30:00",
        "2026-03-08T02:30:00Z",
        " 2026-03-08 02:30:00.0 UTC ",
    ]
    cases = {
        **dict.fromkeys([*utc_strings, "2026-03-08T08:00:00+05:30"], at(8, 2, 30)),
        **dict.fromkeys(
            ["2026-03-08 02:30", "2026-03-08 02:30:60", "2026-03-08 02:30:00\n"]
        ),
    }
    date_cases = {
        at(8, 2): date(2026, 3, 8),
        datetime(1969, 12, 31, 23, tzinfo=UTC): date(1969, 12, 31),
    }
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        check(spark, "a string", parsing.parse_timestamp("a"), cases)
        check(spark, "a timestamp", instants.utc_date("a"), date_cases)


def test_parse_iso_instant_requires_time_zone(spark):
    cases = {
        "2026-03-08T00:00:00Z": at(8),
        "2026-03-08T00:00:00": None,
        "2026-03-08 00:00Z": None,
    }
    check(spark, "a string", parsing.parse_iso_instant("a"), cases)


def test_elapsed_seconds_round_down(spark):
    later = at(1) + timedelta(seconds=1.5)
    cases = {(at(1), later): 1, (later, at(1)): -2}
    check(spark, "a timestamp, b timestamp", instants.seconds_between("a", "b"), cases)


def test_has_valid_coordinates(spark):
    cases = {
        (90.0, -180.0): True,
        (0.0, 1.0): True,
        (0.0, -0.0): False,
        (None, 1.0): False,
    }
    check(spark, "latitude double, longitude double", has_valid_coordinates(), cases)
