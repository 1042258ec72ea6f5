"""Publishing the hourly summary: append, schema evolution, merge, month overwrite.

Each function takes already computed rows. Stage expensive rows first (see
``stage``) so that counting and writing them reads files instead of
recomputing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from slotwise.plans import ingest, summary
from slotwise.session import fresh_dir
from slotwise.sources import tables

DEFAULT_DATABASE = "weather"
SUMMARY_TABLE = f"{DEFAULT_DATABASE}.hourly_summary"
STATION_SUMMARY_TABLE = f"{DEFAULT_DATABASE}.hourly_summary_by_station"

#: The column that summary tables are partitioned by.
MONTH = "yearMonth"
#: The table property that says up to which arrival (in microseconds) the feed was taken in.
RECEIVED_UNTIL = "slotwise.received_until"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared folder and read it back.

    This cuts the lineage: later counts, writes and returns read the staged
    files, and a lost executor does not recompute the upstream plan.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_database(spark: SparkSession, table: str, root: str | None) -> None:
    if "." in table:
        db = table.split(".", 1)[0]
        tables.create_database(spark, db, f"{root}/{db}.db" if root else None)


def publish_summary(
    spark: SparkSession, rows: DataFrame, table: str, root: str | None = None, compact: bool = True
) -> DataFrame:
    """Append summary rows to ``table`` (created if absent) and compact it.

    New columns are added to the table as part of the append; rows already
    in the table are kept and read new columns as null. A table created here is
    partitioned by month (yearMonth), and only the months that got rows are compacted, so
    a run's work follows its own rows and not the table's history. A table without
    partitions is compacted as a whole. Returns the appended rows, staged.
    """
    staged = stage(rows, "summary-rows")
    ensure_database(spark, table, root)
    location = f"{root}/{table.replace('.', '.db/', 1)}" if root else None
    if spark.catalog.tableExists(table) and MONTH not in tables.partition_columns(spark, table):
        tables.append(staged, table, location)
        if compact:
            tables.compact(spark, table)
        return staged
    by_month = with_year_month(staged)
    tables.append(by_month, table, location, [MONTH])
    if compact:
        tables.compact_partitions(spark, table, only=by_month.select(MONTH).distinct().collect())
    return staged


def append_month_by_month(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Append summary rows to an unpartitioned table in one run per month, oldest first.

    Every run compacts the table after its append. Meant for the summary across all stations,
    which has one row per hour however large the feed is, so rewriting it stays cheap.
    Returns what each run did: yearMonth, rows_before, rows_appended, rows_after,
    files_appended and files_after.
    """
    staged = stage(with_year_month(rows), "summary-months")
    runs = []
    for (month,) in sorted(staged.select(MONTH).distinct().collect()):
        before = spark.table(table).count()
        tables.append(staged.where(F.col(MONTH) == month).drop(MONTH), table)
        appended, files = spark.table(table).count(), tables.file_count(spark, table)
        left = tables.compact(spark, table)
        runs.append((month, before, appended - before, spark.table(table).count(), files, left))
    return spark.createDataFrame(
        runs,
        "yearMonth string, rows_before bigint, rows_appended bigint, rows_after bigint, files_appended bigint, files_after bigint",
    )


def _covered_months() -> F.Column:
    """The months in which a record has slots, as an array of yyyy-MM."""
    hours = F.floor((F.unix_micros("valid_to") - F.unix_micros("valid_from")) / 3_600_000_000)
    last = F.timestamp_micros(F.unix_micros("valid_from") + hours * 3_600_000_000)
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.transform(months, lambda m: F.date_format(m, "yyyy-MM"))


def publish_months(
    spark: SparkSession, forecasts: DataFrame, table: str, root: str | None = None, until: str | None = None
) -> list[str]:
    """Bring a month-partitioned table of the per-station summary up to date.

    ``forecasts`` is the whole raw feed. Forecasts received since the last run (and up to
    ``until``, if given) tell which months to compute again, however late they arrived. Those months
    are computed from all records that reach into them, written anew and compacted.
    Files of other months stay as they are, and a run without new forecasts changes nothing.
    Returns the months that were written.

    How far the feed was taken in is kept as a property of the table and set last, so a run that
    fails is made up for by the next one.
    """
    seen = forecasts.where(F.col("receivedAt") <= F.lit(until).cast("timestamp")) if until else forecasts
    new = seen
    exists = spark.catalog.tableExists(table)
    if exists:
        mark = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get(RECEIVED_UNTIL)
        if mark:
            new = seen.where(F.col("receivedAt") > F.timestamp_micros(F.lit(int(mark))))
    latest = new.agg(F.unix_micros(F.max("receivedAt"))).first()[0]
    bounds = ingest.forecast_records(new, deduplicate=False, columns=["valid_from", "valid_to"])
    months = sorted(r[0] for r in bounds.select(F.explode(_covered_months())).distinct().collect())
    records = ingest.forecast_records(seen, deduplicate=False)
    reaching = records.where(F.arrays_overlap(_covered_months(), F.array(*map(F.lit, months)).cast("array<string>")))
    rows = with_year_month(summary.summary(reaching)).where(F.col(MONTH).isin(months))
    if months or not exists:
        ensure_database(spark, table, root)
        location = f"{root}/{table.replace('.', '.db/', 1)}" if root else None
        tables.overwrite_partitions(stage(rows, "summary-months"), table, [MONTH], location)
        tables.compact_partitions(spark, table, only=[Row(**{MONTH: m}) for m in months])
    if latest is not None:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{RECEIVED_UNTIL}' = '{latest}')")
    return months


def merge_summary(spark: SparkSession, rows: DataFrame, table: str, keys=("stationId", "Hour")) -> None:
    """Upsert summary rows so each key holds one current row."""
    tables.merge_rows(spark, table, stage(rows, "summary-merge"), list(keys))


def with_year_month(rows: DataFrame, hour: str = "Hour") -> DataFrame:
    """Add yearMonth, the 'yyyy-MM' prefix of the hour label."""
    return rows.withColumn(MONTH, F.substring(hour, 1, 7))


def overwrite_months(spark: SparkSession, rows: DataFrame, table: str, location: str | None = None) -> None:
    """Write rows into the month-partitioned table, replacing only their months."""
    tables.overwrite_partitions(stage(with_year_month(rows), "summary-months"), table, [MONTH], location)


def distinct_published(published: DataFrame) -> DataFrame:
    """One row per distinct published row; nulls compare equal."""
    return published.distinct()


def changes_vs_published(new_rows: DataFrame, published: DataFrame) -> DataFrame:
    """Classify each new hour as 'new', 'same' or 'changed' against published rows.

    'same' when some published row of that hour has all four metrics equal
    (null equals null). ``published_versions`` counts distinct published rows
    of the hour. New rows are unique per hour, so one left join on the hour
    and one aggregation per hour decide both.
    """
    metrics = ["Average_wind_speed", "Most_common_wind_direction", "Maximum_cloud_coverage", "Average_cloud_base_height"]
    versions = published.select("Hour", *metrics).distinct().select(
        "Hour", *[F.col(m).alias(f"_p_{m}") for m in metrics], F.lit(True).alias("_published")
    )
    joined = new_rows.select("Hour", *metrics).join(versions, "Hour", "left")
    equal = F.lit(True)
    for m in metrics:
        equal = equal & F.col(m).eqNullSafe(F.col(f"_p_{m}"))
    per_hour = joined.groupBy("Hour").agg(
        F.count("_published").alias("published_versions"),
        F.max(F.when(F.col("_published"), equal)).alias("_same"),
    )
    status = F.when(F.col("published_versions") == 0, "new").when(F.col("_same"), "same").otherwise("changed")
    return per_hour.select("Hour", status.alias("status"), "published_versions")

