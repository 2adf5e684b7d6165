"""Tests for generic DataFrame operators: filters, joins, ordering, bands, quantiles, sampling and sketches."""

import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from statecourse.functions.times import hours_since_midnight
from statecourse.operators import joins, ordering, rows, sketches, summaries
from statecourse.operators.folds import reduce_by_key
from statecourse.operators.rolling import with_trailing_mean
from statecourse.operators.scores import with_standard_scores
from statecourse.plans import tables, timecourses
from statecourse.session import changed_settings
from tests.builders import sample, table, collect_sorted_tuples
from tests.compare import assert_same_rows


def test_where_month_filters_with_optional_year(spark):
    timestamps = [
        datetime(2023, 12, 31),
        datetime(2024, 12, 1),
        datetime(2024, 12, 31, 23, 59),
        datetime(2025, 1, 1),
    ]
    samples = table(
        spark, [sample(sample_time=timestamp) for timestamp in [*timestamps, None]]
    )
    assert collect_sorted_tuples(rows.where_month(samples, 12).select("row_id")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(
        rows.where_month(samples, 12, 2024).select("row_id")
    ) == [(2,), (3,)]


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp", "date"])
def test_where_date_part_returns_same_rows_with_and_without_year_range(spark, kind):
    cast_prefix = "cast(TIMESTAMP_NTZ '2022-10-01' + INTERVAL 12 HOURS * nullif(id DIV 2, 5) - INTERVAL '0.000001' SECOND"
    df = spark.range(4000).selectExpr(
        "id", f"{cast_prefix} * (id % 2) AS {kind}) AS `the time`"
    )
    for part, value in [
        ("day", 29),
        ("day", 31),
        ("day", 32),
        ("month", 12),
        ("year", 2023),
    ]:
        actual, expected = (
            rows.where_date_part(df, part, value, "the time", years)
            for years in [(2023, 2024), None]
        )
        assert collect_sorted_tuples(actual.select("id")) == collect_sorted_tuples(
            expected.select("id")
        )


def test_columnwise_sem_per_group(spark):
    df = table(
        spark,
        [(1, 1.0, "u"), (1, 3.0, "v"), (2, None, "w")],
        "k int, x double, label string",
    )
    assert collect_sorted_tuples(summaries.columnwise_sem(df, ["k"])) == [
        (1, "x", 2, 1.0),
        (2, "x", 0, None),
    ]


def test_natural_join_chains_and_matches_null_keys(spark):
    dfs = [
        table(spark, [(None, 1, i), ("a", 1, i + 3)], f"g string, h int, v{i} int")
        for i in range(3)
    ]
    assert collect_sorted_tuples(joins.natural_join(*dfs)) == [
        (None, 1, 0, 1, 2),
        ("a", 1, 3, 4, 5),
    ]


def test_natural_join_raises_without_common_columns(spark):
    with pytest.raises(ValueError):
        joins.natural_join(table(spark, [(1,)], "a int"), table(spark, [(1,)], "b int"))


def test_row_number_for_group_spanning_range_partitions(spark):
    df = spark.range(30_000).selectExpr(
        "id", "nullif(least(id % 10, 2), 2) AS k", "nullif(id % 4, 0) AS x"
    )
    row_number = F.row_number().over(
        Window.partitionBy("k").orderBy(asc_nulls_last("x"), "id")
    )
    expected = df.withColumn("place", row_number.cast("bigint"))
    assert_same_rows(ordering.with_row_number(df, ["x", "id"], ["k"]), expected)


@pytest.mark.parametrize("group_by", [[], ["k"]])
def test_row_number_and_prefix_sum_across_range_partitions_with_duplicates(
    spark, group_by
):
    df = spark.range(3000).selectExpr(
        "nullif(least(id % 10, 2), 1) AS k", "id % 700 AS x", "id % 700 % 3 AS n"
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = ordering.with_row_number(df, ["x"], group_by).select(
            *group_by, "x", "place"
        )
        prefix_sum_df = ordering.with_exclusive_prefix_sum(
            df, ["x"], "n", "before", group_by
        ).select(*group_by, "x", "before")
    running_window = (
        Window.partitionBy(*group_by)
        .orderBy("x")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(
        df.select(*group_by, "x", count("*").over(running_window))
    )
    assert collect_sorted_tuples(prefix_sum_df) == collect_sorted_tuples(
        df.select(*group_by, "x", F.sum("n").over(running_window) - col("n"))
    )


def test_sorting_is_stable_with_nulls_last(spark):
    labels = ["wake ", None, "wake", "", "sleep", "Sleep", "wake", "😀", "\uffee"]
    samples = table(spark, [sample(state=label) for label in labels])
    expected = [4, 6, 5, 3, 7, 1, 9, 8, 2]
    assert [
        row.row_id for row in ordering.stable_sort(samples, ["state"]).collect()
    ] == expected
    numbered_df = ordering.with_row_number(samples, ["state", "row_id"]).select(
        "place", "row_id"
    )
    assert collect_sorted_tuples(numbered_df) == list(enumerate(expected, 1))


def test_head_and_tail_return_all_rows_of_small_table(spark):
    df = table(spark, [(7,), (3,)], "row_id int")
    for take_rows in (ordering.head_rows, ordering.tail_rows):
        assert collect_sorted_tuples(take_rows(df, ["row_id"])) == [(1, 3), (2, 7)]


def test_cumulative_count_with_skewed_values(spark):
    df = spark.range(30_000).selectExpr(
        "id", "least(id % 10, 2) AS k", "if(id % 4 > 0, 0D, sin(id)) AS x"
    )
    expected = df.withColumn(
        "rank", count("*").over(Window.partitionBy("k").orderBy("x"))
    )
    assert_same_rows(ordering.with_cumulative_count(df, "x", ["k"], "rank"), expected)


def test_z_score_is_null_for_constant_groups(spark):
    df = table(
        spark, [(1, 0.1)] * 3 + [(2, 5.0), (3, 0.0), (3, -0.0)], "k int, x double"
    )
    assert (
        collect_sorted_tuples(
            with_standard_scores(df, "x", ["k"]).select("z", "rank_share")
        )
        == [(None, 1.0)] * 6
    )


def test_trailing_window_excludes_lower_bound(spark):
    readings = [
        (0, 1e300),
        (1e-6, 2.0),
        (600, 4.0),
        (600, None),
        (600.000001, 6.0),
        (5000, None),
    ]
    samples = table(
        spark, [sample(seconds, dist_6s=distance) for seconds, distance in readings]
    )
    smoothed = with_trailing_mean(samples, ["track_id"], timedelta(minutes=10))
    assert collect_sorted_tuples(smoothed.select("row_id", "n_known", "mean_dist"))[
        2:
    ] == [
        (3, 2, 3.0),
        (4, 2, 3.0),
        (5, 2, 5.0),
        (6, 0, None),
    ]


def test_trailing_mean_with_dense_time_buckets(spark):
    samples = spark.range(150_000).selectExpr(
        "1 AS track_id",
        "TIMESTAMP_NTZ '2024-08-11 10:03:00' + INTERVAL '0.01' SECOND * id AS sample_time",
        "id * 1D AS dist_6s",
    )
    expected = samples.selectExpr(
        "*",
        "cast(least(dist_6s + 1, 60000) AS bigint) AS n_known",
        "dist_6s - (n_known - 1) / 2 AS mean_dist",
    )
    assert_same_rows(
        with_trailing_mean(samples, ["track_id"], timedelta(minutes=10)), expected
    )


def test_reduce_by_key_merges_partial_aggregates_across_batches(spark):
    df = spark.range(5000, numPartitions=3).selectExpr(
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 9007199254740993 ELSE 1 END AS k",
        "nullif(id, 7) * 1D AS x",
    )
    reduced_df = reduce_by_key(
        df,
        ["k"],
        partial=lambda batch: {
            "n": batch.x.count(),
            "top": batch.x.nlargest(2).tolist(),
        },
        merge=lambda partials: {
            "n": partials.n.sum(),
            "top": sorted(np.concatenate(partials.top), reverse=True)[:2],
        },
        schema="n bigint, top array<double>",
    )
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        actual = collect_sorted_tuples(reduced_df)
    assert actual == [
        (None, 1000, [4995, 4990]),
        (1, 2999, [4999, 4998]),
        (9007199254740993, 1000, [4996, 4991]),
    ]


def test_plot_sample_matches_cohort_distribution(spark, medium_dir, medium):
    sampled = (
        timecourses.cohort_plot_sample(spark, medium_dir)
        .toPandas()
        .fillna({"genotype": "?"})
    )
    eligible = (
        medium.toPandas()
        .dropna(subset=["sample_time", "dist_6s"])
        .fillna({"genotype": "?"})
    )
    for genotype, cohort in eligible.groupby("genotype"):
        points = sampled[sampled.genotype == genotype].sort_values("row_id")
        assert points.draw_no.tolist() == list(range(1, min(2000, len(cohort)) + 1))
        assert points.weight.sum() == pytest.approx(len(cohort))
        for column in ("sample_time", "dist_6s", "row_id"):
            ecdfs = [
                np.searchsorted(np.sort(pdf[column]), cohort[column]) / len(pdf)
                for pdf in (points, cohort)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.06


def test_approximate_quantiles_are_within_rank_error_bound(spark):
    df = spark.range(200_000, numPartitions=7).selectExpr(
        "1 AS k", "(id * 7919 % 200000) * 1D AS x"
    )
    row = sketches.approximate_quantiles(
        df, "x", ["k"], {"p50": 0.5, "p99": 0.99}
    ).first()
    assert (row.n, row.p50, row.p99) == (
        200_000,
        pytest.approx(100_000, abs=201),
        pytest.approx(198_000, abs=201),
    )


def test_approximate_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    ids_df = spark.range(240_000).selectExpr("1 AS k", "id % 2 AS part", "id")

    def estimate_counts(df):
        counts = sketches.approximate_distinct_counts(
            df, ["k"], "part", {"ids": ["id"]}
        )
        return [row[-1] for row in collect_sorted_tuples(counts)]

    assert estimate_counts(ids_df) == pytest.approx(
        [240_000, 120_000, 120_000], rel=0.03
    )
    assert estimate_counts(ids_df.union(ids_df).repartition(5)) == estimate_counts(
        ids_df
    )
