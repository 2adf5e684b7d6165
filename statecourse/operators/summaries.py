"""Grouped aggregations. All use partial aggregation, so large groups are reduced before the shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, inline, lit, struct
from pyspark.sql.types import NumericType

from statecourse.functions import stats
from statecourse.functions.columns import ColumnOrName, as_column

Statistic = Callable[[Column], Mapping[str, Column]]


def summarise(
    df: DataFrame, by: Sequence[ColumnOrName] = (), **aggregates: Column
) -> DataFrame:
    """Compute named aggregates per group in one pass. Null keys form groups; with no keys, one row is returned."""
    return df.groupBy(*by).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def count_by(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    name: str = "n",
    weight: str | None = None,
) -> DataFrame:
    """Count the rows in each group, or sum the ``weight`` column if one is given."""
    return summarise(df, by, **{name: F.sum(weight) if weight else count("*")})


def apply_per_key(
    df: DataFrame, by: Sequence[ColumnOrName], column: str, statistic: Statistic
) -> DataFrame:
    """Apply ``statistic``, a function from a column to named aggregates, to each group.

    For a statistic that Spark's aggregates cannot express, see ``operators.folds``.
    """
    return summarise(df, by, **statistic(as_column(column)))


def standard_error(column: Column) -> dict[str, Column]:
    """A ``Statistic`` returning the count ``n`` and standard error ``sem`` of the non-null values."""
    return {"n": count(column), "sem": stats.sem(column)}


def mean_distance(column: Column) -> dict[str, Column]:
    """A ``Statistic`` returning the row count ``n``, a null-propagating mean and the mean of the non-null values."""
    return {"n": count("*"), "mean_dist": stats.mean(column), "mean_known": avg(column)}


def columnwise_sem(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``standard_error`` of every numeric non-key column in one scan, with one row per group and column."""
    numeric_columns = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in by
    ]
    if not numeric_columns:
        raise ValueError("the table has no numeric column")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            *(
                value.alias(label)
                for label, value in standard_error(as_column(name)).items()
            ),
        )
        for name in numeric_columns
    ]
    return summarise(df, by, _entries=array(column_stats)).select(
        *by, inline("_entries")
    )


def mean_of_means(
    df: DataFrame, column: str, by: Sequence[str], across: Sequence[str]
) -> DataFrame:
    """Average within each unit identified by ``across``, then take the unweighted mean across units.

    ``n_units`` counts all units and ``n_known`` those with no null values. ``mean`` is null if any
    unit's mean is null, while ``sem`` uses only the non-null means.
    """
    unit_means = summarise(df, [*by, *across], _mean=stats.mean(column))
    return summarise(
        unit_means,
        by,
        n_units=count("*"),
        n_known=count("_mean"),
        mean=stats.mean("_mean"),
        sem=stats.sem("_mean"),
    )
