"""Keeping the final observation per station and hour current from a stream.

Every batch's typed reports are appended to a report store partitioned by
observation date; then the final report of every date the batch touches is
recomputed from the store and those date partitions of the final table are
replaced. Corrections and copies arriving days late simply touch an older
date again, and a replayed batch only adds identical reports, which resolve
to the same final row.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.plans import observations
from slotwise.session import use_utc
from slotwise.sources import OBSERVATION_SCHEMA
from slotwise.streaming.feed import in_few_files, part_sizes, read_feed


@dataclasses.dataclass(frozen=True)
class ObservationStore:
    root: str

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def final(self) -> str:
        return f"{self.root}/final"


def read_final(spark: SparkSession, store: ObservationStore) -> DataFrame:
    return spark.read.parquet(store.final).select(*observations.OBSERVATION_COLUMNS)


def apply_reports(spark: SparkSession, raw: DataFrame, store: ObservationStore) -> None:
    use_utc(spark)
    reports = observations.typed_reports(raw).withColumn("obs_date", F.to_date("obs_hour"))
    days = part_sizes(reports, "obs_date")
    if not days:
        return
    in_few_files(reports, "obs_date", "obs_hour", max(days.values())).write.mode("append").partitionBy("obs_date").parquet(store.reports)
    stored = spark.read.parquet(store.reports).where(F.col("obs_date").isin([*days]))
    final = observations.final_reports(stored).withColumn("obs_date", F.to_date("obs_hour"))
    # one file per date: a date holds at most one report per station hour
    (
        final.repartition("obs_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("obs_date")
        .parquet(store.final)
    )


def start(
    spark: SparkSession,
    feed_path: str,
    store: ObservationStore,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream observation files into the final observation table."""
    use_utc(spark)
    feed = read_feed(spark, feed_path, OBSERVATION_SCHEMA, files_per_batch)

    def batch(df: DataFrame, batch_id: int) -> None:
        apply_reports(df.sparkSession, df, store)

    writer = feed.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
