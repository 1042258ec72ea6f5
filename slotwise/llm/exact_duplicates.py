"""Exact duplicates by radix partitioning from the first byte on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.common import part_of, saved

#: Bytes that the first split compares, by how much each later one compares more, and the most.
FIRST, GROWTH, MOST = 64, 64, 1 << 20


def exact_duplicates(docs: DataFrame, first: int = FIRST, growth: int = GROWTH, most: int = MOST) -> DataFrame:
    """Groups of documents with the same text: doc_id, keep_id, group_size, kept, text_sha256.

    Documents are split by length and first bytes, and every group that is left by its
    next bytes, until it is a single document or its texts have ended. Texts are only
    ever compared by their bytes. The digest in the result describes the text and
    decides nothing. Texts of a group are compared in parts, by a hash of `doc_id`, so a text
    that a third of all documents repeat is still spread over many tasks.

    Of equal texts the row with the largest `doc_id` stays. A null text counts as empty,
    and empty texts are equal. Rows without a `doc_id` can't be named, so each is a group
    of its own. `doc_id` should be unique; rows that repeat one along with its text all
    get the same answer. Other columns are ignored.
    """
    text = F.coalesce(docs["text"], F.lit("")).cast("binary")
    rows = docs.select(docs["doc_id"], text.alias("rest"), F.sha2(text, 256).alias("text_sha256"))
    unnamed = rows.where("doc_id is null").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "text_sha256")
    rows = rows.where("doc_id is not null").withColumn("same", F.octet_length("rest").cast("bigint"))
    done, width = [unnamed], first
    while True:
        # `same` stands for all that the documents of a group have in common so far
        rows = rows.select("*", F.substring("rest", 1, width).alias("digit"), part_of("doc_id"))
        parts = rows.groupBy("same", "digit", "part").agg(F.max("doc_id").alias("most"), F.count("*").alias("n"))
        whole = Window.partitionBy("same", "digit")
        groups = parts.select("same", "digit", "part", F.max("most").over(whole).alias("keep_id"), F.sum("n").over(whole).alias("group_size"))
        ended = (F.col("group_size") == 1) | (F.octet_length("rest") <= width)
        rows = saved(
            rows.join(groups, ["same", "digit", "part"]).select(
                "doc_id", "keep_id", "group_size", "text_sha256", F.when(~ended, F.substring("rest", width + 1, 2**31 - 1)).alias("rest")
            ),
            "radix",
        )
        done.append(rows.where("rest is null").drop("rest"))
        rows = rows.where("rest is not null").select("doc_id", F.col("keep_id").alias("same"), "text_sha256", "rest")
        if rows.isEmpty():
            break
        width = min(width * growth, most)
    found = reduce(DataFrame.unionByName, done)
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` without the rows whose text another row with a larger `doc_id` repeats."""
    dropped = exact_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
