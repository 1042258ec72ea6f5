"""Latest-version resolution: keep one whole record per key and slot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_slot(df: DataFrame, keys: Sequence[str], slot: str, order: Sequence[Column]) -> DataFrame:
    """Keep, for every (keys, slot), the row that sorts first by ``order``.

    ``order`` lists the precedence, most important first, for example
    ``[F.col("issue_time").desc_nulls_last(), F.col("seq").desc()]``. It must
    be a total order within a slot for the result to be deterministic.

    Planned as a rank-1 window filter: Spark inserts a partial group limit on
    the map side, so each task ships at most one row per (keys, slot) into the
    shuffle, and a slot that many records cover costs no more than a rare one.
    """
    w = Window.partitionBy(*keys, slot).orderBy(*order)
    return df.withColumn("_precedence", F.row_number().over(w)).where("_precedence = 1").drop("_precedence")
