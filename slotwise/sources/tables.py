"""Publishing DataFrames to catalog tables stored as Parquet.

Plain Parquet tables have no transaction log, so every change that rewrites
rows is written to a new location first, checked, and then made visible with
one catalog update (``ALTER TABLE ... SET LOCATION``). Readers see either the
old files or the new ones, never a mix. Old locations are left in place for
readers that are still using them, until ``clean_up`` removes them. One writer
per table is assumed.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows that a file is meant to hold.
ROWS_PER_FILE = 5_000_000


class SchemaConflict(ValueError):
    """An append would change the type of an existing column."""


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database if it is absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}{where}")


def create_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    location: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Create a Parquet table if it is absent, at ``location`` when given."""
    cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(quote(c) for c in partition_by)})" if partition_by else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{parts}{where}")


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _require_unpartitioned(spark: SparkSession, table: str, action: str) -> None:
    parts = partition_columns(spark, table)
    if parts:
        raise ValueError(f"{action} rewrites whole tables; {table} is partitioned by {parts}, use overwrite_partitions")


def file_count(spark: SparkSession, table: str) -> int:
    """Number of data files currently behind the table."""
    spark.catalog.refreshTable(table)
    return len(spark.table(table).inputFiles())


def evolve_schema(spark: SparkSession, table: str, schema: T.StructType) -> list[str]:
    """Add the columns of ``schema`` that the table lacks; refuse type changes.

    Nothing is changed when any shared column differs in type. Returns the
    added column names. Rows written earlier read the new columns as null.
    """
    added = _missing_fields(spark, table, schema)
    _add_columns(spark, table, added)
    return [f.name for f in added]


def _missing_fields(spark: SparkSession, table: str, schema: T.StructType) -> list[T.StructField]:
    current = {f.name: f.dataType for f in spark.table(table).schema.fields}
    conflicts = [f.name for f in schema.fields if f.name in current and current[f.name] != f.dataType]
    if conflicts:
        raise SchemaConflict(f"append to {table} would change the type of {conflicts}")
    return [f for f in schema.fields if f.name not in current]


def _add_columns(spark: SparkSession, table: str, fields: Sequence[T.StructField]) -> None:
    if fields:
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in fields)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")


def _aligned(df: DataFrame, target: T.StructType) -> DataFrame:
    have = set(df.columns)
    return df.select(
        *[F.col(quote(f.name)) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields]
    )


def append(df: DataFrame, table: str, location: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Append rows, creating the table if absent and adding new columns.

    Earlier rows are never rewritten. Columns the rows lack are written as
    null; columns the table lacks are added first (see ``evolve_schema``).
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        create_table(spark, table, df.schema, location, partition_by)
    else:
        evolve_schema(spark, table, df.schema)
    rows = _aligned(df, spark.table(table).schema)
    parts = partition_columns(spark, table)
    (_gathered(rows, parts) if parts else rows).write.insertInto(table)
    spark.catalog.refreshTable(table)


def _gathered(rows: DataFrame, parts: Sequence[str], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """``rows`` with each partition's in few tasks, so that files follow the data and not the tasks.

    The rows are counted first; stage them if they are expensive.
    """
    most = max(1, math.ceil(rows.count() / rows_per_file))
    columns = [F.col(quote(c)) for c in rows.columns]
    return rows.repartition(*[F.col(quote(p)) for p in parts], F.pmod(F.hash(*columns), F.lit(most)))


def overwrite_partitions(df: DataFrame, table: str, partition_by: Sequence[str], location: str | None = None) -> None:
    """Replace exactly the partitions that ``df`` has rows for.

    Other partitions stay as they are, down to their files, so rerunning with
    the same rows gives the same table. Each partition is written to a new
    folder and switched with one catalog update, so its readers see the old
    rows or the new ones. Partition values must not be null.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        create_table(spark, table, df.schema, location, partition_by)
    else:
        evolve_schema(spark, table, df.schema)
    target = spark.table(table).schema
    new_root = _new_location(spark, table, "p")
    _gathered(_aligned(df, target), partition_by).write.partitionBy(*partition_by).parquet(new_root)
    _point_partitions(spark, table, spark.read.schema(target).parquet(new_root).select(*partition_by).distinct().collect(), new_root)


def _spec(row: Row) -> str:
    return ", ".join(f"{quote(p)} = '{v}'" for p, v in row.asDict().items())


def _point_partitions(spark: SparkSession, table: str, partitions: Sequence[Row], root: str) -> None:
    """Make the given partitions of the table read their folders below ``root``."""
    for row in partitions:
        folder = "/".join(f"{p}={v}" for p, v in row.asDict().items())
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({_spec(row)}) LOCATION '{root}/{folder}'")
        spark.sql(f"ALTER TABLE {table} PARTITION ({_spec(row)}) SET LOCATION '{root}/{folder}'")
    spark.catalog.refreshTable(table)


_VERSION_SUFFIX = re.compile(r"(\.[vcp][0-9a-f]{12})+$")

# The folders that this process made for versions of each table.
_made: dict[str, list[str]] = defaultdict(list)


def _new_location(spark: SparkSession, table: str, tag: str) -> str:
    """A sibling of the table's base folder, named by a fresh version tag."""
    base = _VERSION_SUFFIX.sub("", table_location(spark, table).rstrip("/"))
    return _made_for(table, f"{base}.{tag}{uuid.uuid4().hex[:12]}")


def _made_for(table: str, folder: str) -> str:
    _made[table].append(folder)
    return folder


def clean_up(spark: SparkSession, table: str) -> list[tuple[str, int]]:
    """Remove what the table no longer uses; returns each removed folder and its bytes.

    Every change of a table writes a new folder and leaves the old one for readers
    that still use it, and a write that fails leaves a folder that was never
    used. This removes both kinds, and what failed appends left inside a
    folder in use. Only folders that this process made for the table are touched:
    never those of other tables, of other runs, or one given as the table's location.

    Files in use are asked of the catalog first and nothing of theirs changes, so the
    table stays readable if this stops midway, and a further call removes the rest.
    No write to the table may run meanwhile.
    """
    spark.catalog.refreshTable(table)
    plain = lambda path: unquote(re.sub(r"^[a-z0-9]+:(//[^/]*)?(?=/)", "", path)).rstrip("/")
    used = {plain(table_location(spark, table))} | {plain(f).rsplit("/", 1)[0] for f in spark.table(table).inputFiles()}
    removed = []
    for folder in list(_made[table]):
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        inside = [u for u in used if u == plain(folder) or u.startswith(plain(folder) + "/")]
        if not files.exists(path):
            unused = []
        elif not inside:
            unused = [path]
        else:
            children = [s.getPath() for s in files.listStatus(path) if s.isDirectory()]
            unused = [c for c in children if not any((u + "/").startswith(plain(c.toString()) + "/") for u in inside)]
        for leftover in unused:
            size = files.getContentSummary(leftover).getLength()
            files.delete(leftover, True)
            removed.append((leftover.toString(), size))
        if not inside:
            _made[table].remove(folder)
    return removed


def _switch(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    files: int | None = None,
    expected: int | None = None,
    added: Sequence[T.StructField] = (),
) -> None:
    """Write ``rows`` to a new location, check the count, then repoint the table.

    Rows are counted as they are written unless their number is ``expected``.
    Columns that ``rows`` has beyond the table's are ``added`` once they are safe.
    """
    new_location = _new_location(spark, table, "v")
    out = rows.repartition(files) if files else rows
    if expected is None:
        counted = Observation()
        out.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(new_location)
        expected = counted.get["rows"]
    else:
        out.write.parquet(new_location)
    written = spark.read.parquet(new_location).count()
    if written != expected:
        raise RuntimeError(f"{table}: wrote {written} rows, expected {expected}; table left unchanged")
    _add_columns(spark, table, added)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)


def compact(spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Rewrite an unpartitioned table into fewer files; rows stay as they are.

    The new file count is the row count divided by ``rows_per_file``, but always
    smaller than before if there was more than one file. Returns the
    file count afterwards.
    """
    _require_unpartitioned(spark, table, "compact")
    spark.catalog.refreshTable(table)
    before = file_count(spark, table)
    if before <= 1:
        return before
    snapshot = spark.read.schema(spark.table(table).schema).parquet(table_location(spark, table))
    rows = snapshot.count()
    target = max(1, min(before - 1, math.ceil(rows / rows_per_file)))
    _switch(spark, table, snapshot, target, expected=rows)
    return file_count(spark, table)


def merge_rows(spark: SparkSession, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
    """Upsert: every row of ``rows`` once, plus earlier rows whose key it lacks.

    Keys compare null-safely (null matches null). The merged table is written
    to a new location and switched in with one catalog change, so a failed
    merge leaves the table as it was, and applying the same rows again gives
    the same table.
    """
    _require_unpartitioned(spark, table, "merge_rows")
    spark.catalog.refreshTable(table)
    added = _missing_fields(spark, table, rows.schema)
    target = T.StructType([*spark.table(table).schema.fields, *added])
    current = spark.read.schema(target).parquet(table_location(spark, table))
    new_rows = _aligned(rows, target)
    new_keys = new_rows.select(*[F.col(quote(k)).alias(f"_k{i}") for i, k in enumerate(keys)]).distinct()
    cond = [current[quote(k)].eqNullSafe(new_keys[f"_k{i}"]) for i, k in enumerate(keys)]
    kept = current.join(new_keys, cond, "left_anti")
    _switch(spark, table, kept.unionByName(new_rows), added=added)


def replace(df: DataFrame, table: str, root: str) -> DataFrame:
    """Make ``table`` hold exactly the rows of ``df``; return the table.

    The rows are written to a new folder under ``root`` first. An existing
    table with the same columns is then repointed with one catalog update;
    otherwise its catalog entry (external, so no files) is replaced by one at
    the new folder. Readers see the old rows or the new ones, never a mix,
    and the old files stay where they were.
    """
    spark = df.sparkSession
    location = _made_for(table, f"{root.rstrip('/')}/{table.replace('.', '/')}.v{uuid.uuid4().hex[:12]}")
    df.write.parquet(location)
    written = spark.read.parquet(location)
    if spark.catalog.tableExists(table) and spark.table(table).schema == written.schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    else:
        if spark.catalog.tableExists(table):
            spark.sql(f"DROP TABLE {table}")
        create_table(spark, table, written.schema, location)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def compact_partitions(
    spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE, only: Sequence[Row] | None = None
) -> int:
    """Compact a partitioned table one partition at a time; returns partitions rewritten.

    Partitions holding more files than their rows need are rewritten, all of
    them in one Spark job into a new folder, each with ``ceil(rows /
    rows_per_file)`` files. With ``only``, the others are not even looked at, and
    each of these gets fewer files than before if it has more than one. Each
    rewritten partition is then repointed with one catalog update, after its row
    count is checked, so a reader of any partition sees its old files or
    its new ones. Rows never change, so readers of several partitions see the
    same rows either way.
    """
    parts = partition_columns(spark, table)
    if not parts:
        raise ValueError(f"{table} is not partitioned; use compact")
    spark.catalog.refreshTable(table)
    df = spark.table(table)
    files, needed = F.col("_files"), F.ceil(F.col("_rows") / F.lit(rows_per_file))
    if only is not None:
        if not only:
            return 0
        df = df.where(" OR ".join(f"({_spec(row).replace(', ', ' AND ')})" for row in only))
        needed = F.least(needed, files - 1)
    stats = (
        df.withColumn("_file", F.input_file_name())
        .groupBy(*parts)
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct("_file").alias("_files"))
        .withColumn("_target", F.greatest(F.lit(1), needed))
        .where(files > F.col("_target"))
    )
    todo = stats.collect()  # one row per partition to rewrite, bounded by the partition count
    if not todo:
        return 0
    new_root = _new_location(spark, table, "c")
    targets = spark.createDataFrame([(*[row[p] for p in parts], row["_target"]) for row in todo], stats.select(*parts, "_target").schema)
    selected = df.join(F.broadcast(targets), parts)
    # a hash of the row spreads a partition over its target files deterministically
    spread = selected.withColumn("_slot", F.pmod(F.hash(*[F.col(quote(c)) for c in df.columns]), F.col("_target")))
    spread.repartition(*parts, "_slot").drop("_slot", "_target").write.partitionBy(*parts).parquet(new_root)
    written = spark.read.schema(df.schema).parquet(new_root).groupBy(*parts).count().collect()
    counts = {tuple(r[p] for p in parts): r["count"] for r in written}
    for row in todo:
        key = tuple(row[p] for p in parts)
        if counts.get(key) != row["_rows"]:
            raise RuntimeError(f"{table} partition {key}: wrote {counts.get(key)} rows, expected {row['_rows']}")
    _point_partitions(spark, table, [Row(**{p: row[p] for p in parts}) for row in todo], new_root)
    return len(todo)
