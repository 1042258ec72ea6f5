"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.session import fresh_dir

#: Parts that a group of rows is dealt into, so that one task never gets a whole hot group.
PARTS = 64

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the
    stages before the table.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def part_of(column: str) -> Column:
    """The part of its group that a row belongs to."""
    return F.pmod(F.xxhash64(column), F.lit(PARTS)).alias("part")


def spaced_words(text: str) -> tuple[str, list[str]]:
    """`text` as a first chunk and chunks that each followed one space.

    The text is cut before every space that follows a character other than
    white space, so ``first + "".join(" " + x for x in rest)`` restores it.
    """
    if _SPACE_AFTER_SPACE.search(text):
        first, *rest = _BEFORE_SPACE.split(text)
        return first, [x[1:] for x in rest]
    first, *rest = text.split(" ")
    return first, rest
