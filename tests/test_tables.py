import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from slotwise.plans import ingest, publish, summary
from slotwise.session import fresh_dir
from slotwise.sources import tables
from tests.rows import forecast, raw_frame

SCHEMA = "Hour string, Average_wind_speed decimal(3,1), Most_common_wind_direction int"


def new_table(spark, rows, schema=SCHEMA, partition_by=(), files=1):
    db = f"t_{uuid.uuid4().hex[:8]}"
    root = fresh_dir(spark, "table-tests")
    tables.create_database(spark, db, f"{root}/{db}.db")
    df = spark.createDataFrame(rows, schema)
    table = f"{db}.summary"
    tables.create_table(spark, table, df.schema, f"{root}/{db}.db/summary", partition_by)
    if rows:
        df.repartition(files).write.insertInto(table)
    spark.catalog.refreshTable(table)
    return table


def null_last(row):
    return tuple((v is None, str(v)) for v in row)


def content(spark, table):
    return sorted((tuple(r) for r in spark.table(table).collect()), key=null_last)


def test_append_creates_and_keeps_rows(spark):
    db = f"t_{uuid.uuid4().hex[:8]}"
    tables.create_database(spark, db, fresh_dir(spark, "db"))
    rows = spark.createDataFrame([("2024-01-01 00:00:00", Decimal("1.0"), 10)], SCHEMA)
    tables.append(rows, f"{db}.s")
    tables.append(rows, f"{db}.s")
    assert len(spark.table(f"{db}.s").collect()) == 2


def test_append_adds_columns_and_refuses_type_changes(spark):
    table = new_table(spark, [("h1", Decimal("1.0"), 10), ("h1", Decimal("1.0"), 10)])
    wider = spark.createDataFrame([("A", "h2", Decimal("2.0"), 20)], "stationId string, " + SCHEMA)
    tables.append(wider, table)
    assert spark.table(table).columns == ["Hour", "Average_wind_speed", "Most_common_wind_direction", "stationId"]
    assert content(spark, table) == sorted(
        [("h1", Decimal("1.0"), 10, None), ("h1", Decimal("1.0"), 10, None), ("h2", Decimal("2.0"), 20, "A")],
        key=null_last,
    )
    before = content(spark, table)
    retyped = spark.createDataFrame([("h3", 2.5, 30)], "Hour string, Average_wind_speed double, Most_common_wind_direction int")
    with pytest.raises(tables.SchemaConflict):
        tables.append(retyped.withColumn("extra", F.lit(1)), table)
    assert content(spark, table) == before
    assert "extra" not in spark.table(table).columns


def test_compaction_lowers_file_count_and_keeps_rows(spark):
    rows = [(f"h{i % 5}", Decimal("1.5") if i % 3 else None, i % 4) for i in range(60)]
    table = new_table(spark, rows, files=6)
    before, snapshot = tables.file_count(spark, table), content(spark, table)
    assert before > 1
    after = tables.compact(spark, table)
    assert after < before
    assert content(spark, table) == snapshot
    assert tables.compact(spark, table) == after


def test_merge_replaces_keys_null_safely_and_is_idempotent(spark):
    schema = SCHEMA + ", stationId string"
    old = [("h1", Decimal("1.0"), 1, None), ("h1", Decimal("1.0"), 1, None), ("h2", Decimal("2.0"), 2, None)]
    table = new_table(spark, old, schema)
    new = spark.createDataFrame([("h1", Decimal("9.0"), 9, None), ("h2", Decimal("3.0"), 3, "A")], schema)
    publish.merge_summary(spark, new, table)
    expected = [("h1", Decimal("9.0"), 9, None), ("h2", Decimal("2.0"), 2, None), ("h2", Decimal("3.0"), 3, "A")]
    assert content(spark, table) == sorted(expected, key=null_last)
    publish.merge_summary(spark, new, table)
    assert content(spark, table) == sorted(expected, key=null_last)


def test_month_overwrite_replaces_only_new_months(spark):
    schema = SCHEMA + ", stationId string, yearMonth string"
    old = [("2024-01-01 00:00:00", Decimal("1.0"), 1, None, "2024-01"), ("2024-02-01 00:00:00", Decimal("2.0"), 2, None, "2024-02")]
    table = new_table(spark, old, schema, partition_by=["yearMonth"])
    new = spark.createDataFrame([("2024-02-03 00:00:00", Decimal("5.0"), 5, "A")], SCHEMA + ", stationId string")
    for _ in range(2):
        publish.overwrite_months(spark, new, table)
        with pytest.raises(ValueError):
            tables.compact(spark, table)
        assert content(spark, table) == sorted(
            [
                ("2024-01-01 00:00:00", Decimal("1.0"), 1, None, "2024-01"),
                ("2024-02-03 00:00:00", Decimal("5.0"), 5, "A", "2024-02"),
            ],
            key=null_last,
        )


def test_partition_compaction_rewrites_only_fragmented_partitions(spark):
    schema = SCHEMA + ", yearMonth string"
    rows = [(f"2024-01-0{i % 9 + 1} 00:00:00", Decimal("1.0"), i, "2024-01") for i in range(40)]
    table = new_table(spark, rows, schema, partition_by=["yearMonth"], files=5)
    single = spark.createDataFrame([("2024-02-01 00:00:00", Decimal("2.0"), 1, "2024-02")], schema)
    single.coalesce(1).write.insertInto(table)
    spark.catalog.refreshTable(table)
    before = content(spark, table)
    assert tables.compact_partitions(spark, table) == 1
    assert content(spark, table) == before
    per_partition = spark.table(table).withColumn("f", F.input_file_name()).groupBy("yearMonth").agg(
        F.count_distinct("f").alias("files")
    )
    assert {r.yearMonth: r.files for r in per_partition.collect()} == {"2024-01": 1, "2024-02": 1}
    assert tables.compact_partitions(spark, table) == 0


def test_replace_switches_rows_and_keeps_old_files(spark):
    root = fresh_dir(spark, "replace")
    db = f"t_{uuid.uuid4().hex[:8]}"
    tables.create_database(spark, db, f"{root}/{db}.db")
    table = f"{db}.detail"
    first = spark.createDataFrame([("h1", Decimal("1.0"), 1)], SCHEMA)
    tables.replace(first, table, root)
    old_files = spark.table(table).inputFiles()
    second = spark.createDataFrame([("h2", Decimal("2.0"), 2), ("h3", Decimal("3.0"), 3)], SCHEMA)
    tables.replace(second, table, root)
    assert content(spark, table) == [("h2", Decimal("2.0"), 2), ("h3", Decimal("3.0"), 3)]
    assert sorted(tuple(r) for r in spark.read.parquet(*old_files).collect()) == [("h1", Decimal("1.0"), 1)]
    wider = second.withColumn("stationId", F.lit("A"))
    tables.replace(wider, table, root)
    assert spark.table(table).columns[-1] == "stationId"
    assert len(content(spark, table)) == 2


def test_clean_up_removes_replaced_versions_and_interrupted_writes(spark):
    root = fresh_dir(spark, "clean-up")
    db = f"t_{uuid.uuid4().hex[:8]}"
    tables.create_database(spark, db, f"{root}/{db}.db")
    row = lambda hour: spark.createDataFrame([(hour, Decimal("1.0"), 1)], SCHEMA)
    other = f"{db}.other"
    for table in (f"{db}.summary", other):
        tables.replace(row("h1"), table, root)
        tables.replace(row("h2"), table, root)
    table = f"{db}.summary"
    failing = row("h3").withColumn("Hour", F.raise_error(F.lit("stopped for the test")).cast("string"))
    for write in (lambda: tables.replace(failing, table, root), lambda: tables.append(failing, table)):
        with pytest.raises(Exception, match="stopped for the test"):
            write()
    tables.append(row("h4"), table)
    kept_of_other = tables._made[other].copy()
    removed = tables.clean_up(spark, table)
    assert len(removed) >= 2 and all(size >= 0 for _, size in removed)
    assert [r[0] for r in content(spark, table)] == ["h2", "h4"]
    assert tables.clean_up(spark, table) == []
    assert all(os.path.isdir(folder.removeprefix("file:")) for folder in kept_of_other)


def test_clean_up_can_be_stopped_and_run_again(spark, monkeypatch):
    root = fresh_dir(spark, "clean-up")
    db = f"t_{uuid.uuid4().hex[:8]}"
    tables.create_database(spark, db, f"{root}/{db}.db")
    table = f"{db}.summary"
    for hour in ("h1", "h2", "h3"):
        tables.replace(spark.createDataFrame([(hour, Decimal("1.0"), 1)], SCHEMA), table, root)
    # the first folder goes, then the list of folders can't be updated any more
    made = tables._made[table]

    class Stopping(list):
        def remove(self, folder):
            raise KeyboardInterrupt

    monkeypatch.setitem(tables._made, table, Stopping(made))
    with pytest.raises(KeyboardInterrupt):
        tables.clean_up(spark, table)
    assert [r[0] for r in content(spark, table)] == ["h3"]
    monkeypatch.setitem(tables._made, table, made)
    assert len(tables.clean_up(spark, table)) == 1
    assert [r[0] for r in content(spark, table)] == ["h3"]


def files_by_month(spark, table):
    spark.catalog.refreshTable(table)
    found = spark.table(table).select("yearMonth", F.input_file_name().alias("file")).distinct().collect()
    return {m: sorted(r.file for r in found if r.yearMonth == m) for m in {r.yearMonth for r in found}}


def test_months_are_rewritten_only_where_new_forecasts_reach(spark):
    month = lambda m, **other: {"issue": f"2024-{m:02}-01T00:00:00Z", "start": f"2024-{m:02}-01T01:00:00Z", "end": f"2024-{m:02}-01T05:00:00Z", **other}
    later = dt.datetime(2024, 9, 1)
    first = [forecast(m, **month(m)) for m in (1, 2, 3, 4)]
    late = [
        forecast(10, **month(2, speed="9.9", received=later)),
        # from the last half hour of March: no slot falls into April
        forecast(11, issue="2024-03-31T00:00:00Z", start="2024-03-31T22:30:00Z", end="2024-04-01T00:10:00Z", received=later),
        forecast(12, **month(4, end="2024-03-01T00:00:00Z", received=later)),
    ]
    feed = raw_frame(spark, first + late)
    table, root = f"t_{uuid.uuid4().hex[:8]}.summary", fresh_dir(spark, "months")
    assert publish.publish_months(spark, feed, table, root, until="2024-08-01T00:00:00Z") == ["2024-01", "2024-02", "2024-03", "2024-04"]
    before = files_by_month(spark, table)
    assert publish.publish_months(spark, feed, table, root) == ["2024-02", "2024-03"]
    after = files_by_month(spark, table)
    assert {m for m in before if before[m] == after[m]} == {"2024-01", "2024-04"}
    whole = publish.with_year_month(summary.summary(ingest.forecast_records(feed)))
    assert content(spark, table) == sorted((tuple(r) for r in whole.select(spark.table(table).columns).collect()), key=null_last)
    assert publish.publish_months(spark, feed, table, root) == []
    assert files_by_month(spark, table) == after


def test_published_months_are_compacted_and_others_left_alone(spark):
    table, root = f"t_{uuid.uuid4().hex[:8]}.summary", fresh_dir(spark, "months")
    rows = lambda *months: spark.createDataFrame([(f"2024-{m:02}-01 0{h}:00:00", Decimal("1.0"), h) for m in months for h in range(9)], SCHEMA)
    publish.publish_summary(spark, rows(1, 2), table, root)
    before = files_by_month(spark, table)
    publish.publish_summary(spark, rows(2, 3).withColumn("stationId", F.lit("A")), table, root)
    after = files_by_month(spark, table)
    assert before["2024-01"] == after["2024-01"] and {len(f) for f in after.values()} == {1}
    assert spark.table(table).count() == 36 and spark.table(table).where("stationId = 'A'").count() == 18
