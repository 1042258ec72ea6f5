"""Value counts, ranking and the mode within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, by: Sequence[str], value: str, count_name: str = "records") -> DataFrame:
    """One row per (by, value) present, null value included.

    The count is of non-null values, so the null group counts 0. Partial
    aggregation runs before the shuffle, so a hot group ships one row per task.
    """
    return df.groupBy(*by, value).agg(F.count(value).alias(count_name))


def rank_values(
    counts: DataFrame, by: Sequence[str], value: str, count_name: str = "records", rank_name: str = "rank"
) -> DataFrame:
    """Number the values of each group 1, 2, ... by descending count.

    Ties go to the smaller value; the null value comes last. Ranks have no
    gaps or repeats.
    """
    w = Window.partitionBy(*by).orderBy(F.col(count_name).desc(), F.col(value).asc_nulls_last())
    return counts.withColumn(rank_name, F.row_number().over(w))


def mode_with_count(df: DataFrame, by: Sequence[str], value: str, count_name: str = "records") -> DataFrame:
    """The most frequent non-null value per group and how often it occurs.

    Ties go to the smallest value; the value is null (count 0) only when every
    value in the group is null.
    """
    ranked = rank_values(value_counts(df, by, value, count_name), by, value, count_name, "_rank")
    return ranked.where("_rank = 1").drop("_rank")
