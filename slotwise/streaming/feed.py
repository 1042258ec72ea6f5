"""Reading a folder of arriving Parquet files as a stream, and storing its batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.sources.tables import ROWS_PER_FILE


def read_feed(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Files landing in ``path`` as a stream under a declared schema, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def part_sizes(rows: DataFrame, part: str) -> dict:
    """The number of rows for each value of ``part``, a column with few values such as a day."""
    return {r[part]: r["n"] for r in rows.groupBy(part).agg(F.count(F.lit(1)).alias("n")).collect()}


def in_few_files(rows: DataFrame, part: str, key: str, largest: int, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """``rows`` with those of each ``part`` in as few tasks as they need files.

    So a batch leaves one file per partition it touches, however many tasks it ran in, and
    more only where the ``largest`` one has over ``rows_per_file`` rows; ``key`` spreads those.
    """
    files = max(1, math.ceil(largest / rows_per_file))
    return rows.repartition(part, F.pmod(F.xxhash64(key), F.lit(files)))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset has been written at ``path`` yet."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
