"""Feed monitors: arrivals per station and hour, and each station's newest issue.

Both keep a small table current, batch by batch. A replayed batch stores the same
rows again, which count once, and a record counts however late its file lands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.plans import ingest
from slotwise.session import use_utc
from slotwise.sources import RAW_FORECAST_SCHEMA
from slotwise.streaming.feed import exists, in_few_files, part_sizes, read_feed


def _write_parts(df: DataFrame, path: str, part: str) -> None:
    """Replace the partitions of the table at ``path`` that ``df`` has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)


def count_arrivals(rows: DataFrame, path: str) -> None:
    """Take a batch of feed rows into the arrivals at ``path``.

    What arrived is stored by day of ``receivedAt``, and only the days that the
    batch touches are counted again. Rows without that time don't count.
    """
    spark = rows.sparkSession
    hour = F.date_format("receivedAt", "yyyy-MM-dd-HH").alias("hour")
    arrived = rows.select("stationId", "seq", hour).where("hour is not null").distinct().withColumn("day", F.substring("hour", 1, 10))
    # bounded by the days of the calendar that a batch spans
    days = part_sizes(arrived, "day")
    if days:
        in_few_files(arrived, "day", "seq", max(days.values())).write.mode("append").partitionBy("day").parquet(f"{path}/seqs")
        stored = spark.read.schema("stationId string, seq bigint, hour string, day string").parquet(f"{path}/seqs").where(F.col("day").isin([*days]))
        counts = stored.groupBy("day", "hour", "stationId").agg(F.count_distinct("seq").alias("records"))
        _write_parts(counts.repartition("day"), f"{path}/counts", "day")


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Distinct seq that arrived per station and hour: stationId, window_start, records."""
    counts = spark.read.schema("hour string, stationId string, records bigint, day string").parquet(f"{path}/counts")
    return counts.select("stationId", F.to_timestamp("hour", "yyyy-MM-dd-HH").alias("window_start"), "records")


def _newest(rows: DataFrame) -> DataFrame:
    """The distinct rows (stationId, issue_time, seq) of each station's newest issue."""
    top = rows.groupBy(F.col("stationId").alias("station")).agg(F.max("issue_time").alias("newest"))
    of_top = rows["stationId"].eqNullSafe(top["station"]) & (rows["issue_time"] == top["newest"])
    return rows.join(top, of_top, "left_semi").distinct()


def keep_newest_issue(rows: DataFrame, path: str, batch_id: int) -> None:
    """Merge a batch of feed rows into the newest issue of each station at ``path``.

    Only usable records count (both validity bounds parse, end not before start). Each
    batch writes a version of its own, made from the version before it, so a replay
    gives the same one. A version holds no more than the records of one issue per station.
    """
    spark = rows.sparkSession
    t = ingest.typed_columns()
    usable = ingest.reject_reason(t["valid_from"], t["valid_to"]).isNull()
    issued = rows.where(usable).select("stationId", t["issue_time"].alias("issue_time"), "seq").where("issue_time is not null")
    merged = _newest(issued)
    if exists(spark, path):
        versions = spark.read.parquet(path)
        before = versions.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
        if before is not None:
            merged = _newest(merged.unionByName(versions.where(F.col("batch") == before).drop("batch")))
    _write_parts(merged.withColumn("batch", F.lit(batch_id)), path, "batch")


def read_newest_issue(spark: SparkSession, path: str) -> DataFrame:
    """Per station, its newest issue time, the number of groups issued then and the last seq of them."""
    versions = spark.read.parquet(path)
    last = versions.agg(F.max("batch")).first()[0]
    rows = versions.where(F.col("batch") == last).groupBy("stationId", "issue_time")
    return rows.agg(F.count(F.lit(1)).alias("groups"), F.max("seq").alias("last_seq"))


def _start(
    spark: SparkSession, feed_path: str, batch: Callable[[DataFrame, int], None], checkpoint: str, files_per_batch: int | None, available_now: bool
) -> StreamingQuery:
    use_utc(spark)
    feed = read_feed(spark, feed_path, RAW_FORECAST_SCHEMA, files_per_batch)
    writer = feed.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_arrival_counts(
    spark: SparkSession, feed_path: str, path: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep the arrivals at ``path`` current from the feed; read them with ``read_arrivals``."""
    return _start(spark, feed_path, lambda rows, _: count_arrivals(rows, path), checkpoint, files_per_batch, available_now)


def start_latest_issue(
    spark: SparkSession, feed_path: str, path: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep each station's newest issue at ``path`` current; read it with ``read_newest_issue``."""
    return _start(spark, feed_path, lambda rows, batch_id: keep_newest_issue(rows, path, batch_id), checkpoint, files_per_batch, available_now)
