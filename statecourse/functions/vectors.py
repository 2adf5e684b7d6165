"""Arithmetic on short arrays of doubles, such as 24-hour profiles."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, size, sqrt, zip_with

from statecourse.functions.columns import ColumnOrName


def vector_sum(vector: ColumnOrName) -> Column:
    """Return the sum of the elements."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def vector_mean(vector: ColumnOrName) -> Column:
    """Return the mean of the elements."""
    return vector_sum(vector) / size(vector)


def euclidean_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Euclidean distance between two arrays of the same length."""
    return sqrt(vector_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))))
