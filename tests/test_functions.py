"""Edge-case tests for column expressions."""

import math
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from statecourse.functions import stats, text, times
from statecourse.functions.arithmetic import clamp, safe_divide, safe_sqrt
from statecourse.functions.vectors import euclidean_distance, vector_mean
from tests.builders import table


def evaluate_expression(spark, data_type, values, expression):
    return [
        row[0]
        for row in table(spark, [(v,) for v in values], f"x {data_type}")
        .select(expression)
        .collect()
    ]


def aggregate(spark, values, *expressions):
    return tuple(
        table(spark, [(v,) for v in values], "x double").agg(*expressions).first()
    )


def test_parse_time_converts_to_utc(spark):
    expected = {
        "2024-08-11": datetime(2024, 8, 11),
        "2024/08/11 01:02:03": datetime(2024, 8, 11, 1, 2, 3),
        "2024-08-11T01:02:03Z": datetime(2024, 8, 11, 1, 2, 3),
        "2024-08-11T01:02:03+02:00": datetime(2024, 8, 10, 23, 2, 3),
        "2024-08-31 23:45:00.25-00:30": datetime(2024, 9, 1, 0, 15, 0, 250_000),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    assert evaluate_expression(
        spark, "string", expected, times.parse_time("x")
    ) == list(expected.values())


def test_parse_time_returns_null_for_malformed_input(spark):
    # Synthetic timestamps, deliberately malformed.
    malformed = [
        "junk",
        "",
        None,
        "2023-02-29",
        "2024-08-11 24:00:00",
        "2024-08-11 01:02:60",
        "2024-08-11\n",
    ]
    malformed += [
        "2024-08-11 01:02:03.1234567",
        "2024-08-11 01:02:03+02:75",
        "2024-08-11+02:00",
        "2024-08/11",
    ]
    assert evaluate_expression(spark, "string", malformed, times.parse_time("x")) == [
        None
    ] * len(malformed)


def test_parse_time_matches_strptime(spark):
    def strptime_utc(value):
        try:
            parsed = datetime.strptime(value, "%Y-%m-%dT%H:%M:%S.%f%z")
        except ValueError:
            return None
        return parsed.replace(tzinfo=None) - parsed.utcoffset()

    components = [
        ["1582-", "1900-", "2000-", "2023-", "2024-"],
        ["00-10", "01-01", "02-29", "04-31", "10-10", "12-31", "13-01"],
        ["T00:00:00", "T23:59:59", "T24:00:00", "T10:60:00"],
        [".5", ".000001"],
        ["Z", "-00:00", "+05:45", "-09:30", "+14:00", "+01:60"],
    ]
    inputs = ["".join(parts) for parts in product(*components)]
    assert evaluate_expression(spark, "string", inputs, times.parse_time("x")) == [
        strptime_utc(value) for value in inputs
    ]


def test_round_time_rounds_half_hour_up(spark):
    expected = {
        datetime(2024, 8, 31, 10, 29, 59, 999_999): datetime(2024, 8, 31, 10),
        datetime(2024, 8, 31, 10, 30): datetime(2024, 8, 31, 11),
        datetime(2024, 8, 31, 23, 30): datetime(2024, 9, 1),
        datetime(2024, 3, 10, 2, 10): datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23, 29, 59, 500_000): datetime(1969, 12, 31, 23),
        None: None,
    }
    assert evaluate_expression(
        spark, "timestamp_ntz", expected, times.round_time("x")
    ) == list(expected.values())


def test_weeks_start_on_monday(spark):
    boundary_times = [datetime(2024, 8, 11, 23, 59), datetime(2024, 8, 12)]
    weeks = evaluate_expression(
        spark, "timestamp_ntz", boundary_times, times.floor_time("x", times.WEEK)
    )
    assert weeks == [datetime(2024, 8, 5), datetime(2024, 8, 12)]


def test_time_bucket_rejects_zero_width(spark):
    with pytest.raises(ValueError):
        times.time_bucket("x", timedelta(0))


def test_hours_since_midnight_includes_fractions(spark):
    timestamps = [
        datetime(2024, 8, 11, 8, 30),
        datetime(2024, 8, 11, 8, 6),
        datetime(2024, 8, 11, 0, 0, 0, 36),
    ]
    assert evaluate_expression(
        spark, "timestamp_ntz", timestamps, times.hours_since_midnight("x")
    ) == [8.5, 8.1, 1e-8]


def test_numbers_are_parsed_strictly(spark):
    # Synthetic numeric strings, some deliberately malformed.
    inputs = [
        "7",
        "+7",
        "3e-04",
        ".5",
        " 7",
        "3,75",
        "NaN",
        "1e999",
        "1d",
        "9" * 20,
        "",
    ]
    assert (
        evaluate_expression(spark, "string", inputs, text.parse_integer("x"))
        == [7, 7] + [None] * 9
    )
    assert evaluate_expression(spark, "string", inputs, text.parse_number("x")) == [
        7,
        7,
        3e-4,
        0.5,
        *[None] * 5,
        1e20,
        None,
    ]


def test_composite_key_formats_null_part_as_na(spark):
    key = text.composite_key(lit(1), "x", lit("a"))
    assert evaluate_expression(spark, "bigint", [None, 10**15], key) == [
        "1_NA_a",
        "1_1000000000000000_a",
    ]


def test_undefined_arithmetic_returns_null(spark):
    values = [4.0, 0.0, -1.0, None]
    assert evaluate_expression(spark, "double", values, safe_divide(lit(6), "x")) == [
        1.5,
        None,
        -6.0,
        None,
    ]
    assert evaluate_expression(spark, "double", values, safe_sqrt("x")) == [
        2.0,
        0.0,
        None,
        None,
    ]
    assert evaluate_expression(spark, "double", values, clamp("x", 0, 1)) == [
        1.0,
        0.0,
        0.0,
        None,
    ]


def test_summary_statistics(spark):
    agg_funcs = [stats.minimum, stats.maximum, stats.mean, stats.sd, stats.sem]
    actual = aggregate(spark, [2, 5, 3, 9, 1], *(f("x") for f in agg_funcs))
    assert actual == pytest.approx((1, 9, 4, math.sqrt(10), math.sqrt(2)))


def test_aggregates_except_sem_propagate_nulls_by_default(spark):
    agg_funcs = [stats.mean, stats.sd, stats.total, stats.minimum, stats.maximum]
    assert aggregate(
        spark, [1, None, 3], *(f("x") for f in agg_funcs), stats.sem("x")
    ) == (*[None] * 5, 1)
    nulls_skipped = aggregate(
        spark, [1, None, 3], *(f("x", skip_nulls=True) for f in agg_funcs)
    )
    assert nulls_skipped == pytest.approx((2, math.sqrt(2), 4, 1, 3))


def test_sd_and_sem_are_null_for_single_value(spark):
    assert aggregate(spark, [3], stats.sd("x"), stats.sem("x")) == (None, None)


def test_correlation_is_null_when_variance_is_only_rounding_error(spark):
    pairs_df = table(
        spark,
        [(0.1, 1.0), ((0.1 + 0.1 + 0.1) / 3, 2.0), (0.1, 4.0)],
        "x double, y double",
    )
    actual = pairs_df.agg(
        stats.correlation("x", "y"), stats.correlation("y", -col("y"))
    ).first()
    assert tuple(actual) == (None, pytest.approx(-1))


def test_p_values_match_closed_form_solutions(spark):
    t_stats_df = table(
        spark,
        [(-3.0, 1.0), (3.0, 2.0), (0.0, 5.0), (1.5, 1e8), (None, None)],
        "t double, dof double",
    )
    actual = [
        row[0]
        for row in t_stats_df.select(stats.two_sided_p_value("t", "dof")).collect()
    ]
    expected = [
        1 - 2 * math.atan(3) / math.pi,
        1 - 3 / math.sqrt(11),
        1,
        math.erfc(1.5 / math.sqrt(2)),
    ]
    assert actual == [*map(pytest.approx, expected), None]


def test_vector_arithmetic(spark):
    vectors_df = table(
        spark, [([0.0, 3.0], [4.0, 0.0])], "a array<double>, b array<double>"
    )
    assert tuple(
        vectors_df.select(euclidean_distance("a", "b"), vector_mean("a")).first()
    ) == (5.0, 1.5)
