"""Bootstrap intervals and permutation tests that resample fish.

A group's fish are split into blocks of bounded size. For every replicate, each block computes how many
of the group's draws are allocated to it, samples them and emits their sum. The replicates follow exactly
the distribution of resampling the whole group, yet no task holds more than one block at a time. All seeds
derive from the group's keys, so reruns and retried tasks give the same values.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    percentile,
    posexplode,
    shiftrightunsigned,
    sort_array,
    when,
    xxhash64,
)

from statecourse.models.tasks import apply_to_groups
from statecourse.operators.joins import join_lookup, join_on
from statecourse.operators.ordering import with_row_number
from statecourse.operators.rows import where_not_null
from statecourse.operators.summaries import summarise
from statecourse.protocol import FISH_ID, WILD_TYPE
from statecourse.sources.scratch import materialise

BLOCK_SIZE = 1024

# Mean differences within this tolerance count as tied; they differ only by floating-point summation order.
_TIE = 1e-12


def allocate_block_draws(
    seed: int,
    block: int,
    block_size: int,
    population: int,
    draws: np.ndarray,
    replace: bool,
) -> np.ndarray:
    """Return how many of each replicate's draws are allocated to one block.

    The block range is bisected repeatedly, and the draws are split randomly between the halves. All blocks
    in a range use the same seed for its split, so they agree without coordination between tasks.
    """
    low, high = 0, -(-population // block_size)
    while high - low > 1:
        middle = (low + high) // 2
        left_size = (middle - low) * block_size
        right_size = min(high * block_size, population) - middle * block_size
        generator = np.random.default_rng([seed, low, high])
        if replace:
            left_draws = generator.binomial(draws, left_size / (left_size + right_size))
        else:
            left_draws = generator.hypergeometric(left_size, right_size, draws)
        low, high, draws = (
            (low, middle, left_draws)
            if block < middle
            else (middle, high, draws - left_draws)
        )
    return draws


def _assign_blocks(shares: DataFrame, by: Sequence[str], block_size: int) -> DataFrame:
    """Split each group's fish into numbered blocks, each with its ``shares`` and the group's ``seed``."""
    block = expr(f"(place - 1) div {block_size}").alias("block")
    numbered = with_row_number(shares, ["share", FISH_ID], by)
    return summarise(
        numbered, [*by, block], shares=sort_array(collect_list("share"))
    ).withColumn("seed", _group_seed(by))


def _group_seed(by: Sequence[str]) -> Column:
    return shiftrightunsigned(xxhash64(lit(len(by)), *by), 1)


def _aggregate_block_sums(
    blocks: DataFrame, by: Sequence[str], sum_fn: Callable[..., dict[int, np.ndarray]]
) -> DataFrame:
    """Sum the draws of all blocks into ``drawn``, per group, ``n_fish`` and ``replicate``.

    ``sum_fn`` takes a block's ``number`` and other columns, and returns its partial sums keyed by ``n_fish``.
    """

    def sum_block(**columns: np.ndarray) -> dict[str, list]:
        sums = sum_fn(**{name: values[0] for name, values in columns.items()})
        return {"n_fish": list(sums), "sums": list(sums.values())}

    numbered = blocks.withColumn("number", col("block"))
    partial_sums = apply_to_groups(
        numbered, [*by, "block"], sum_block, "n_fish bigint, sums array<double>"
    )
    exploded = partial_sums.select(
        *by, "n_fish", posexplode("sums").alias("replicate", "drawn")
    )
    return summarise(exploded, [*by, "n_fish", "replicate"], drawn=F.sum("drawn"))


def _bootstrap_sums(
    shares: np.ndarray,
    seed: int,
    number: int,
    population: int,
    replicates: int,
    block_size: int,
) -> dict[int, np.ndarray]:
    draws = allocate_block_draws(
        seed,
        number,
        block_size,
        population,
        np.full(replicates, population),
        replace=True,
    )
    sampled = np.random.default_rng([seed, number, number + 1]).choice(
        shares, (replicates, draws.max())
    )
    return {
        population: sampled.sum(axis=1, where=np.arange(draws.max()) < draws[:, None])
    }


def shuffled_prefix_sums(
    values: np.ndarray, most: int, replicates: int, generator: np.random.Generator
) -> np.ndarray:
    """Return prefix sums of one random permutation per replicate. Row k sums the first k values, for k up to ``most``."""
    remaining = np.tile(
        np.arange(len(values), dtype=np.min_scalar_type(len(values)))[:, None],
        replicates,
    )
    sums = np.zeros((most + 1, replicates))
    replicate_idx = np.arange(replicates)
    for step in range(most):
        swap_idx = generator.integers(step, len(values), replicates)
        sums[step + 1] = sums[step] + values[remaining[swap_idx, replicate_idx]]
        remaining[swap_idx, replicate_idx] = remaining[step]
    return sums


def _permutation_sums(
    shares: np.ndarray,
    seed: int,
    number: int,
    group_seed: int,
    n_wt: int,
    sizes: np.ndarray,
    is_control: bool,
    replicates: int,
    block_size: int,
) -> dict[int, np.ndarray]:
    """Return a block's partial sums for each cohort size in ``sizes``, reusing the same permutations for all sizes."""

    def allocate_draws(size: int) -> np.ndarray:
        control_draws = np.random.default_rng([group_seed, size]).hypergeometric(
            n_wt, size, size, replicates
        )
        population, draws = (
            (n_wt, control_draws) if is_control else (size, size - control_draws)
        )
        return allocate_block_draws(
            seed, number, block_size, population, draws, replace=False
        )

    draws_by_size = {size: allocate_draws(size) for size in sizes.tolist()}
    max_draws = max(block_draws.max() for block_draws in draws_by_size.values())
    sums = shuffled_prefix_sums(
        shares, max_draws, replicates, np.random.default_rng([seed, number, number + 1])
    )
    return {
        size: sums[block_draws, np.arange(replicates)]
        for size, block_draws in draws_by_size.items()
    }


def bootstrap_interval(
    shares: DataFrame,
    by: Sequence[str],
    level: float = 0.95,
    replicates: int = 2000,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each group's exact ``mean_share`` and percentile bootstrap interval. The interval is null for a single fish."""
    observations = materialise(shares.select(*by, FISH_ID, "share"))
    group_stats = summarise(
        observations, by, population=count("*"), mean_share=avg("share")
    )
    blocks = join_lookup(_assign_blocks(observations, by, block_size), group_stats, by)
    sum_fn = partial(_bootstrap_sums, replicates=replicates, block_size=block_size)
    sums = _aggregate_block_sums(blocks, [*by, "mean_share"], sum_fn)
    replicate_mean = when(col("n_fish") > 1, col("drawn") / col("n_fish"))
    bounds = percentile(replicate_mean, [(1 - level) / 2, (1 + level) / 2])
    return summarise(
        sums, [*by, "n_fish", "mean_share"], ci_low=bounds[0], ci_high=bounds[1]
    )


def permutation_test(
    shares: DataFrame,
    by: Sequence[str],
    cohort: str = "genotype",
    control: str = WILD_TYPE,
    replicates: int = 10_000,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Run a two-sided permutation test of each cohort's mean ``share`` against the control's, per group.

    A permuted cohort draws some of its fish from the cohort and the rest from the controls. The controls' partial
    sums depend only on the cohort's size, so control rows are never duplicated per cohort; n fish allow at most
    sqrt(2n) distinct sizes. The observed split counts as one replicate, so ``p_value`` is never zero.
    """
    shares = materialise(
        where_not_null(shares, cohort).select(*by, cohort, FISH_ID, "share")
    )
    cohort_keys = [*by, cohort]
    is_control = col(cohort) == control
    controls = summarise(
        shares.filter(is_control), by, n_wt=count("*"), control_total=F.sum("share")
    )
    cohorts = summarise(
        shares.filter(~is_control),
        cohort_keys,
        n_fish=count("*"),
        observed=F.sum("share"),
    )
    comparisons = materialise(join_lookup(cohorts, controls, by))
    blocks = _assign_blocks(shares, cohort_keys, block_size)
    blocks = materialise(
        blocks.withColumns({"group_seed": _group_seed(by), "is_control": is_control})
    )
    sum_fn = partial(_permutation_sums, replicates=replicates, block_size=block_size)

    distinct_sizes = summarise(comparisons, [*by, "n_wt"], sizes=collect_set("n_fish"))
    control_sums = _aggregate_block_sums(
        join_lookup(blocks.filter(is_control).drop(cohort), distinct_sizes, by),
        by,
        sum_fn,
    )
    cohort_sizes = comparisons.select(
        *cohort_keys, "n_wt", array("n_fish").alias("sizes")
    )
    cohort_sums = _aggregate_block_sums(
        join_lookup(blocks, cohort_sizes, cohort_keys), cohort_keys, sum_fn
    )
    joined = join_on(
        cohort_sums,
        control_sums.withColumnRenamed("drawn", "lent"),
        [*by, "n_fish", "replicate"],
    )

    def mean_difference(total: Column) -> Column:
        return total / col("n_fish") - (
            col("observed") + col("control_total") - total
        ) / col("n_wt")

    sums = join_lookup(joined, comparisons, [*cohort_keys, "n_fish"]).withColumn(
        "mean_diff", mean_difference(col("observed"))
    )
    n_extreme = count_if(
        F.abs(mean_difference(col("drawn") + col("lent"))) >= F.abs("mean_diff") - _TIE
    )
    return summarise(
        sums,
        [*cohort_keys, "n_fish", "n_wt", "mean_diff"],
        p_value=(n_extreme + 1) / (replicates + 1),
    )
