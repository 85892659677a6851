"""Unit tests for column expressions."""

import math
from datetime import UTC, date, datetime, timedelta, timezone
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sparkmarts.functions import dates, numbers, readable, text
from tests.awkward import DST_GAP_TIMESTAMP
from tests.building import make_df
from tests.comparing import rows

MAX_LONG = 2**63 - 1


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Provide a helper that checks a column function against input/output pairs, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_outputs(column_fn, data_type, cases):
        input_df = make_df(spark, {"value": data_type}, [(value,) for value in cases])
        assert (
            dict(rows(input_df.select("value", column_fn("value").alias("result"))))
            == cases
        )

    return assert_outputs


def test_words_splits_only_on_space_tab_cr_lf_and_form_feed(check):
    cases = {
        " a  A\ta.\r\nb\fc ": ["a", "A", "a.", "b", "c"],
        "x\vy\xa0z": ["x\vy\xa0z"],
        "": [],
    }
    check(text.words, "string", cases)


def test_lists_split_into_raw_or_cleaned_items(check):
    check(
        text.split_list,
        "string",
        {"X, Y,,X": ["X", " Y", "", "X"], "": [""], None: None},
    )
    check(
        text.list_items,
        "string",
        {"X, Y z ,,X": ["X", "Y z", "X"], " , ": [], "\tX": ["\tX"], None: None},
    )
    check(
        lambda value: text.list_items(value, "|"), "string", {"a, b| c": ["a, b", "c"]}
    )


def test_trimming_removes_only_spaces(check):
    check(text.trim_upper, "string", {" tv show ": "TV SHOW", "\tx": "\tX"})
    check(text.has_text, "string", {"  ": False, "": False, "\t": True, None: None})


def test_lenient_int_parses_only_valid_int32_values(check):
    valid = {" +2019 ": 2019, "-2147483648": -(2**31), "007": 7}
    check(
        text.lenient_int,
        "string",
        valid | dict.fromkeys(["2147483648", "2019.7", "1e3", "", "\t1", "1\n", None]),
    )


def test_extracts_first_number_and_word_from_duration(check):
    check(
        text.first_number,
        "string",
        {"90 min": 90, "1 h 35 min": 1, "min": None, "9" * 11: None, None: None},
    )
    check(
        text.first_letters,
        "string",
        {"1 Season": "SEASON", "2 Seasons": "SEASONS", "95": "", None: None},
    )


def test_date_parsers_return_null_for_invalid_or_malformed_dates(check):
    invalid = [
        "Aug 4, 2017",
        "February 30, 2020",
        "May 1, 2020 (tbc)",
        "May 1, 20",
        "May 1, 0000",
        "",
        None,
    ]
    check(
        dates.parse_long_date,
        "string",
        {" aUGUST 04, 2017": date(2017, 8, 4)} | dict.fromkeys(invalid),
    )
    invalid = ["2025-02-29", "2025-3-07", "2025-03-07T00", "2025", ""]
    check(
        dates.parse_iso_date,
        "string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize(
    ("unit", "expected"),
    [("second", (2, 30, 15)), ("minute", (2, 30)), ("hour", (2,)), ("day", ())],
)
def test_truncation_ignores_session_time_zone(check, unit, expected):
    cases = {
        DST_GAP_TIMESTAMP + timedelta(milliseconds=999): datetime(2025, 3, 9, *expected)
    }
    check(lambda value: dates.truncate_time(value, unit), "timestamp_ntz", cases)


def test_calendar_arithmetic(check):
    check(
        dates.month_key,
        "timestamp_ntz",
        {datetime(2025, 12, 31, 23, 59): 202512, datetime(1970, 1, 1): 197001},
    )
    check(
        lambda start: dates.calendar_year_diff(start, lit(date(2020, 1, 1))),
        "date",
        {date(2000, 12, 31): 20},
    )
    check(
        lambda days: dates.add_days(lit(date(1970, 1, 1)), days),
        "bigint",
        {-1: date(1969, 12, 31)},
    )
    dst_gap_cases = {DST_GAP_TIMESTAMP - timedelta(hours=1): DST_GAP_TIMESTAMP}
    check(
        lambda timestamp: dates.add_seconds(timestamp, lit(3600)),
        "timestamp_ntz",
        dst_gap_cases,
    )


def test_load_time_returns_given_or_current_timestamp_in_utc(spark):
    loaded_at = datetime(2025, 12, 14, 3, 0, 0, 123456, timezone(timedelta(hours=3)))
    timestamp_cols = [
        dates.load_time(loaded_at),
        dates.load_time(loaded_at, "milliseconds"),
        dates.load_time(),
    ]
    seconds_ts, millis_ts, current_ts = spark.range(1).select(*timestamp_cols).first()
    assert (seconds_ts, millis_ts) == (
        datetime(2025, 12, 14),
        datetime(2025, 12, 14, 0, 0, 0, 123000),
    )
    assert current_ts.microsecond == 0
    assert abs(current_ts.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=5
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-MAX_LONG, MAX_LONG), st.integers(1, MAX_LONG)),
        max_size=200,
    )
)
@example(
    [
        (numerator, denominator)
        for numerator in range(-300, 301)
        for denominator in (8, 200, 1000)
    ]
)
@example(
    [(10**18 // 200 + offset, 10**18) for offset in (-1, 0, 1)]
    + [(MAX_LONG, 1), (MAX_LONG, MAX_LONG)]
)
def test_rounded_ratio_matches_exact_arithmetic(spark, pairs):
    ratio_cols = (
        numbers.rounded_ratio("n", "d", 2, rounding).alias(rounding)
        for rounding in ("even", "away")
    )
    for n, d, even, away in rows(
        make_df(spark, {"n": "bigint", "d": "bigint"}, pairs).select(
            "n", "d", *ratio_cols
        )
    ):
        scaled_ratio = Fraction(100 * n, d)
        assert even * 100 == round(scaled_ratio)
        assert away * 100 == math.floor(abs(scaled_ratio) + Fraction(1, 2)) * (
            1 if n > 0 else -1
        )


def test_division_by_zero_returns_null(check):
    check(
        lambda divisor: numbers.safe_ratio(lit(1), divisor),
        "bigint",
        {0: None, 4: 0.25},
    )
    check(lambda total: numbers.percent(lit(1), total), "bigint", {0: None, 4: 25.0})
    check(
        lambda before: numbers.reduction_percent(before, lit(457_103)),
        "bigint",
        {0: None, 533_914: 14.39},
    )


def test_bucketize_returns_first_matching_bucket(check):
    cases = {1: "low", 2: "mid", 5: "mid", 6: "high", None: None}
    check(
        lambda value: numbers.bucketize(value, {"low": 1, "mid": 5}, "high"),
        "int",
        cases,
    )


def test_readable_sizes_and_quantities(check):
    sizes = {
        0: "0.00 B",
        912: "912.00 B",
        1152: "1.12 KiB",
        1408: "1.38 KiB",
        250_000: "244.14 KiB",
        None: None,
    }
    check(
        readable.readable_size,
        "bigint",
        sizes | {2**20 - 1: "1024.00 KiB", MAX_LONG: "8.00 EiB"},
    )
    quantities = {
        50: "50.00",
        1005: "1.00 thousand",
        20_000: "20.00 thousand",
        10**15: "1000.00 trillion",
    }
    check(readable.readable_quantity, "bigint", quantities)


def test_readable_units_change_at_exact_powers_of_base(check):
    for formatter, base, units in (
        (readable.readable_size, 1024, readable.SIZE_UNITS),
        (readable.readable_quantity, 1000, readable.QUANTITY_UNITS),
    ):
        check(
            formatter,
            "bigint",
            {base**power: f"1.00{unit}" for power, unit in enumerate(units)},
        )
        check(
            formatter,
            "bigint",
            {
                base**power - 1: f"{base}.00{units[power - 1]}"
                for power in range(2, len(units))
            },
        )
