"""Interval expansion onto a fixed-step time grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CLOSED = ("both", "left")


def expand_intervals(
    df: DataFrame,
    start: str,
    end: str,
    slot: str = "slot",
    step: str = "1 hour",
    closed: str = "both",
) -> DataFrame:
    """One row per grid point of each row's [start, end] interval.

    Slots step from each row's own start (a 01:30 start gives 01:30, 02:30,
    ...); nothing is snapped and uncovered points get no row. ``closed="both"``
    includes the end, so equal bounds give one slot; ``closed="left"`` stops
    strictly before the end. Rows with a null bound or an end before the start
    produce nothing; the ingest plan sets those records aside beforehand.

    The slot array is built per row inside the JVM and exploded in the same
    stage, so expansion adds no shuffle. Select only the columns you need
    before calling it: every column is repeated once per slot.
    """
    if closed not in _CLOSED:
        raise ValueError(f"closed must be one of {_CLOSED}, got {closed!r}")
    s, e = F.col(start), F.col(end)
    interval = F.expr(f"INTERVAL {step}")
    if closed == "both":
        grid = F.when(e >= s, F.sequence(s, e, interval))
    else:
        grid = F.when(e > s, F.sequence(s, e - F.expr("INTERVAL 1 MICROSECOND"), interval))
    others = [c for c in df.columns if c != slot]
    return df.select(*others, F.explode(grid).alias(slot))
