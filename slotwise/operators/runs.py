"""Runs of consecutive grid points ("gaps and islands")."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    t: str,
    step_seconds: int = 3600,
    start: str = "run_start",
    end: str = "run_end",
    length: str = "length",
) -> DataFrame:
    """Maximal runs of points one step apart within each ``keys`` group.

    Rows must be unique per (keys, t). A point's position on the grid minus
    its rank in the group is constant along a run, so the run is found with
    one window and one aggregation. Choose ``keys`` so a group stays small:
    for the runs an individual record wins, group by the record itself.
    """
    pos = F.floor(F.unix_micros(F.col(t)) / F.lit(step_seconds * 1_000_000))
    w = Window.partitionBy(*keys).orderBy(t)
    marked = df.withColumn("_run", pos - F.row_number().over(w))
    return marked.groupBy(*keys, "_run").agg(
        F.min(t).alias(start), F.max(t).alias(end), F.count(F.lit(1)).alias(length)
    ).drop("_run")


def missing_runs(
    df: DataFrame,
    keys: Sequence[str],
    t: str,
    step: str = "1 hour",
    step_seconds: int = 3600,
    start: str = "gap_start",
    end: str = "gap_end",
    length: str = "hours",
) -> DataFrame:
    """Maximal runs of grid points absent between each group's first and last point.

    ``df`` must hold distinct (keys, t) points on one grid. A group's window
    holds one row per covered point, which is bounded by the time span rather
    than by the data volume, so a station with many records costs no more
    than one with few once the points are distinct.
    """
    w = Window.partitionBy(*keys).orderBy(t)
    prev = F.lag(t).over(w)
    interval = F.expr(f"INTERVAL {step}")
    steps = (F.unix_micros(F.col(t)) - F.unix_micros(prev)) / F.lit(step_seconds * 1_000_000)
    with_prev = df.select(*keys, t, prev.alias("_prev"), steps.alias("_steps"))
    gaps = with_prev.where(F.col("_steps") > 1)
    return gaps.select(
        *keys,
        (F.col("_prev") + interval).alias(start),
        (F.col(t) - interval).alias(end),
        (F.col("_steps") - 1).cast("bigint").alias(length),
    )
