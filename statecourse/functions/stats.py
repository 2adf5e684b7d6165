"""Aggregate functions with explicit null handling.

``mean``, ``sd``, ``total``, ``minimum`` and ``maximum`` return null if any input is null, so missing
data is visible in the result; pass ``skip_nulls=True`` to ignore nulls. The standard error always
ignores nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    lit,
    reflect,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from statecourse.functions.arithmetic import clamp
from statecourse.functions.columns import ColumnOrName, as_column

# Means of equal values can differ by floating-point error; treat a relative range this small as zero.
_ROUNDING_TOLERANCE = 1e-13


def _apply_null_policy(
    aggregate: Column, column: ColumnOrName, skip_nulls: bool
) -> Column:
    return aggregate if skip_nulls else when(count(column) == count("*"), aggregate)


def mean(column: ColumnOrName, skip_nulls: bool = False) -> Column:
    """Return the arithmetic mean."""
    return _apply_null_policy(avg(column), column, skip_nulls)


def sd(column: ColumnOrName, skip_nulls: bool = False) -> Column:
    """Return the sample standard deviation, or null for a single value."""
    return _apply_null_policy(stddev_samp(column), column, skip_nulls)


def total(column: ColumnOrName, skip_nulls: bool = False) -> Column:
    """Return the sum."""
    return _apply_null_policy(F.sum(column), column, skip_nulls)


def minimum(column: ColumnOrName, skip_nulls: bool = False) -> Column:
    """Return the minimum value."""
    return _apply_null_policy(F.min(column), column, skip_nulls)


def maximum(column: ColumnOrName, skip_nulls: bool = False) -> Column:
    """Return the maximum value."""
    return _apply_null_policy(F.max(column), column, skip_nulls)


def sem(column: ColumnOrName) -> Column:
    """Return the standard error of the mean of the non-null values, or null if there are fewer than two."""
    return try_divide(stddev_samp(column), sqrt(count(column)))


def sem_by_observations(
    column: ColumnOrName, observation_count: ColumnOrName
) -> Column:
    """Return the standard deviation of aggregated values divided by the square root of the raw observation count.

    This treats every raw sample as independent, so the result is much smaller than ``sem``.
    """
    return try_divide(stddev_samp(column), sqrt(F.sum(observation_count)))


def fraction(condition: Column) -> Column:
    """Return the fraction of rows that satisfy a condition, ignoring rows where it is null."""
    return avg(condition.cast("double"))


def has_variance(column: ColumnOrName, scale: ColumnOrName | None = None) -> Column:
    """Check whether the values vary beyond rounding error, relative to their own magnitude or that of ``scale``."""
    magnitude = F.max(F.abs(column if scale is None else scale))
    return F.max(column) - F.min(column) > magnitude * _ROUNDING_TOLERANCE


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_variance(x) & has_variance(y), clamp(r, -1.0, 1.0))


def two_sided_p_value(t_value: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of a Student's t statistic with ``dof`` degrees of freedom.

    Uses the regularised incomplete beta function from Commons Math, which ships with every Spark distribution.
    """
    t_value = as_column(t_value)
    dof = as_column(dof).cast("double")
    x = dof / (dof + t_value * t_value)
    beta = reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        x,
        dof / 2,
        lit(0.5),
    )
    return when(x.isNotNull(), beta.cast("double"))


def chi_square_p_value(statistic: ColumnOrName, dof: int) -> Column:
    """Return the upper-tail p-value of a chi-square statistic with ``dof`` degrees of freedom, using Commons Math."""
    x = as_column(statistic) / 2
    tail = reflect(
        lit("org.apache.commons.math3.special.Gamma"),
        lit("regularizedGammaQ"),
        lit(dof / 2),
        x,
    )
    return when(x.isNotNull(), tail.cast("double"))
