"""Consecutive ids in a global order without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.session import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def consecutive_ids(df: DataFrame, order: Sequence[Column], id_col: str, partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order``, without gaps or repeats.

    The rows are range-partitioned and sorted on ``order`` and written once to
    the shared checkpoint folder, which fixes the partition layout and cuts
    lineage. One small aggregation counts the rows of every partition (one row
    per partition, so its size is bounded by the partition count); a running
    sum over those counts gives each partition's first id, and each row adds
    its position within the partition. ``order`` must be a total order for
    the ids not to depend on the input layout.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .checkpoint(eager=True)
    )
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(id_col, F.col("_offset") + F.col("_pos")).drop("_part", "_pos", "_offset")
