"""Tests for applying arbitrary Python functions to the sorted rows of each group."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from statecourse.models.series import (
    apply_to_sorted_groups,
    effective_sem_of_batches,
    effective_sem_per_key,
    map_sorted_groups,
)
from statecourse.session import changed_settings
from tests.builders import table, collect_sorted_tuples
from tests.test_statistics import reference_effective_sem

LARGE_ROW_COUNT = 3_000_000


@pytest.fixture
def one_huge_key(spark):
    """Return a skewed DataFrame: key 0 has a permutation of ``range(LARGE_ROW_COUNT)`` and key 1 has a single 0."""
    return spark.range(LARGE_ROW_COUNT + 1).selectExpr(
        f"id DIV {LARGE_ROW_COUNT} AS k", f"id * 1000003 % {LARGE_ROW_COUNT} AS x"
    )


def test_map_sorted_groups_streams_large_group_in_ordered_bounded_batches(one_huge_key):
    def summarize_batches(batches):
        n, in_order, max_batch_size = 0, True, 0
        for batch in batches:
            in_order &= np.array_equal(batch.x, n + np.arange(len(batch)))
            n = n + len(batch)
            max_batch_size = max(max_batch_size, len(batch))
        yield {"n": n, "in_order": in_order, "largest": max_batch_size}

    actual = map_sorted_groups(
        one_huge_key,
        ["k"],
        ["x"],
        summarize_batches,
        "n bigint, in_order boolean, largest int",
    )
    assert collect_sorted_tuples(actual) == [
        (0, LARGE_ROW_COUNT, True, 10_000),
        (1, 1, True, 1),
    ]


def test_apply_to_sorted_groups_passes_entire_group_regardless_of_size(one_huge_key):
    actual = apply_to_sorted_groups(
        one_huge_key,
        ["k"],
        ["x"],
        lambda rows: {"median": rows.x.median()},
        "median double",
    )
    assert collect_sorted_tuples(actual) == [(0, (LARGE_ROW_COUNT - 1) / 2), (1, 0.0)]


def test_group_function_can_exit_early_or_return_no_rows(spark):
    def find_first_over_ten(batches):
        for batch in batches:
            if batch.x.max() > 10:
                return [batch[batch.x > 10].head(1)]
        return []

    df = table(
        spark,
        [(k, x) for x in range(40, 0, -1) for k in range(20) if k % 2 or x < 5],
        "k int, x int",
    )
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        assert collect_sorted_tuples(
            map_sorted_groups(df, ["k"], ["x"], find_first_over_ten, "x int")
        ) == [(k, 11) for k in range(1, 20, 2)]
    assert map_sorted_groups(
        df.limit(0), ["k"], ["x"], find_first_over_ten, "x int"
    ).isEmpty()
    with pytest.raises(ValueError, match="at least one key"):
        apply_to_sorted_groups(df, [], ["x"], pd.DataFrame.head, "x int")


def iter_batches(values, rows):
    return (
        pd.DataFrame({"x": values[start : start + rows]})
        for start in range(0, len(values), rows)
    )


@pytest.mark.parametrize("batch_rows", [1, 37, 5000])
@pytest.mark.parametrize("max_lag", [40, 1999, 10_000])
def test_single_pass_effective_sem_matches_reference(batch_rows, max_lag):
    values = (
        1e6 + np.sin(np.arange(2000) / 15) + np.random.default_rng(0).normal(size=2000)
    )
    (actual,) = effective_sem_of_batches(iter_batches(values, batch_rows), "x", max_lag)
    assert tuple(actual.values()) == pytest.approx(
        (*reference_effective_sem(values), True), rel=1e-8
    )


def test_effective_sem_of_large_series_uses_bounded_memory():
    values = np.sin(np.arange(LARGE_ROW_COUNT) / 3) + np.random.default_rng(0).normal(
        size=LARGE_ROW_COUNT
    )
    tracemalloc.start()
    (actual,) = effective_sem_of_batches(
        iter_batches(values, 10_000), "x", max_lag=1000
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tuple(actual.values()) == pytest.approx(
        (*reference_effective_sem(values), True)
    )
    assert peak_bytes < values.nbytes / 10


def test_effective_sem_is_recomputed_when_autocorrelation_extends_past_max_lag(spark):
    noise = np.random.default_rng(0).normal(size=300)
    groups = {
        None: noise + np.arange(300) / 10,
        1: noise[:101],
        2: [1.5],
        3: [0.1] * 150,
        4: [0.0] * 40 + [2.0],
    }
    reversed_rows = [
        (k, i, x) for k, values in groups.items() for i, x in enumerate(values)
    ][::-1]
    df = table(spark, reversed_rows, "k int, i int, x double")
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = collect_sorted_tuples(
            effective_sem_per_key(df, ["k"], ["i"], "x", max_lag=4)
        )
    assert actual == [
        pytest.approx((k, *reference_effective_sem(values)))
        for k, values in groups.items()
    ]
