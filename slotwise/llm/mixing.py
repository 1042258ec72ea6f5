"""Mixing sources to target weights.

Every source is dealt into blocks of documents. How often a source's blocks are drawn
follows from its weight; which output shard gets how many blocks of each source comes from
a tree of multivariate hypergeometric splits: a node hands its left half of the shards a
random share of its blocks, as if drawn without replacement, and the rest to its right
half. So quotas are exact in total and random in place. Each shard then draws its own
range of each source's permuted blocks, and is shuffled by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.common import saved

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
#: No source is repeated more often than this.
MOST = 3
BLOCK_WORDS = 50_000
SHARD_BLOCKS = 64


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST) -> list[float]:
    """How many words to take of each source so that the sum of `sizes` is shared by weight.

    No source gives more than `most` times its size. What is above goes to the others by
    weight, until none is above.
    """
    given = [0.0] * len(sizes)
    free, left = [i for i, n in enumerate(sizes) if n], float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        above = [i for i in free if left * weights[i] / total > most * sizes[i]]
        if not above:
            for i in free:
                given[i] = left * weights[i] / total
            break
        for i in above:
            given[i] = float(most * sizes[i])
        left -= sum(given[i] for i in above)
        free = [i for i in free if i not in above]
    return given


def shard_quotas(blocks: Sequence[int], shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The range of each source's permuted blocks, first and end, that a shard draws.

    Walks down the splitting tree to the shard. Every node has a seed of its own, so all
    shards see the same splits without telling each other.
    """
    first, counts = np.zeros(len(blocks), np.int64), np.array(blocks, np.int64)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        total = int(counts.sum())
        rng = np.random.default_rng((seed, low, high))
        # shares of a total that doesn't divide evenly differ by one block at most
        left = rng.multivariate_hypergeometric(counts, total * (middle - low) // (high - low), method="marginals")
        if shard < middle:
            counts, high = left, middle
        else:
            first, counts, low = first + left, counts - left, middle
    return first, first + counts


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST, seed: int = 0, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """`docs` mixed by source: its rows as often as they are drawn, with `shard` and `place`.

    Sources in ascending code point order, null last, weigh as `weights` says, over and
    over. The mix has about as many words as `docs`. A source's documents are all drawn
    equally often, except that the last round takes only some of them, up to its target.
    Sort by `place` within `shard` to read the mix in its shuffled order. Documents
    without words come along with their block. An empty table gives an empty mix. Other columns
    stay as they are, whatever their names; columns named `shard` or `place` are replaced.
    `doc_id` should be unique: rows that share one are taken or left together in the last
    round. Rows without a `doc_id` are never taken singly, only with their whole block. Only
    sums per source reach the driver; the number of sources must be moderate.
    """
    docs = docs.drop("shard", "place")
    # the whole row in one column, so that no name of the caller's meets one used here
    whole = docs.select("doc_id", "source", F.struct(*(docs[x] for x in docs.columns)).alias("_row"))
    plan, sized, draws = _plan(docs, weights, most, seed, block_words, shard_blocks)
    fitting = _fitting(sized, draws, seed)
    # what a source takes of single documents goes where its partly taken block does
    last = fitting.select("_source", "_block").distinct().join(draws.where("_room is not null").drop("_block"), "_source")
    rows = _dealt(whole, plan, seed).join(draws.where("_room is null").unionByName(last), ["_source", "_block"])
    part = rows.where("_room is not null").join(fitting.select("doc_id"), "doc_id", "left_semi")
    # the copy's number is part of the hash, so repeats of a document lie apart
    place = F.xxhash64(F.lit(seed), "doc_id", "_copy")
    return rows.where("_room is null").unionByName(part).select("_row.*", "shard", place.alias("place"))


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """What `mix` takes of each document: doc_id, size, source_size, target, taken.

    `target` is the number of words wanted of the document's source.
    """
    options = {"weights": WEIGHTS, "most": MOST, "seed": 0, "block_words": BLOCK_WORDS, "shard_blocks": SHARD_BLOCKS} | options
    plan, sized, draws = _plan(docs, **options)
    copies = draws.where("_room is null").groupBy("_source", "_block").agg(F.count("*").alias("copies"))
    rows = sized.join(copies, ["_source", "_block"], "left").join(_fitting(sized, draws, options["seed"]).select("doc_id", F.lit(1).alias("more")), "doc_id", "left")
    taken = F.col("size") * (F.coalesce("copies", F.lit(0)) + F.coalesce("more", F.lit(0)))
    return rows.join(F.broadcast(plan), "_source").select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def _dealt(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """`docs` with the number of their source and of their block in it."""
    plan = plan.select(F.col("source").alias("_name"), "_source", "_blocks")
    rows = docs.join(F.broadcast(plan), docs["source"].eqNullSafe(plan["_name"]))
    return rows.withColumn("_block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("_blocks")).cast("int")).drop("_name", "_blocks")


def _before(rows: DataFrame, turn: Column, value: Column) -> DataFrame:
    """`rows` with `before`: the sum of `value` over the rows of their source that come earlier by `turn`.

    `turn` is a hash. Its upper bits cut each source into up to 1024 ranges, which are summed
    first, so the rows of a large source never meet in one task.
    """
    rows = rows.withColumn("_turn", turn).withColumn("_range", F.shiftright("_turn", 54)).withColumn("_value", value)
    ranges = rows.groupBy("_source", "_range").agg(F.sum("_value").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("_source").orderBy("_range")) - F.col("n")
    ranges = ranges.select("_source", "_range", earlier.alias("_earlier"))
    inside = Window.partitionBy("_source", "_range").orderBy("_turn", "_block", "_copy").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.col("_earlier") + F.sum("_value").over(inside) - F.col("_value")
    return rows.join(ranges, ["_source", "_range"]).withColumn("before", before).drop("_turn", "_range", "_value", "_earlier")


def _plan(docs: DataFrame, weights: Sequence[float], most: int, seed: int, block_words: int, shard_blocks: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """A row for each source, for each document (with its size), and for each drawn block."""
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint")
    sized = saved(docs.select("doc_id", "source", size.alias("size")), "sizes")
    sums = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    # Python orders text by code point
    sources = sorted(s for s in sums if s is not None) + [None] * (None in sums)
    sizes = [sums[s] for s in sources]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], most)
    rows = [(s, i, n, t, max(1, math.ceil(n / block_words))) for i, (s, n, t) in enumerate(zip(sources, sizes, wanted))]
    plan = spark.createDataFrame(rows, "source string, _source int, source_size bigint, target double, _blocks int")
    sized = _dealt(sized, plan, seed).drop("source")

    # whole rounds take every block; the last one takes blocks in random order up to the target
    blocks = sized.groupBy("_source", "_block").agg(F.sum("size").alias("words")).join(F.broadcast(plan), "_source")
    blocks = _before(blocks.withColumn("_copy", F.lit(0)), F.xxhash64(F.lit(seed + 1), "_block"), F.col("words"))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    blocks = blocks.withColumn("rounds", rounds).withColumn("room", F.col("target") - F.col("rounds") * F.col("source_size") - F.col("before"))
    copies = F.expr("sequence(1, rounds + int(room > 0 and source_size > 0))")
    blocks = blocks.withColumn("_copy", F.explode(F.when(F.expr("rounds + int(room > 0 and source_size > 0) > 0"), copies)))
    # the words that this copy of the block may take; null: all
    room = F.when((F.col("_copy") > F.col("rounds")) & (F.col("room") < F.col("words")), F.col("room"))
    blocks = blocks.select("_source", "_block", "_copy", room.alias("_room"))
    blocks = _before(blocks, F.xxhash64(F.lit(seed + 2), "_block", "_copy"), F.lit(1))
    draws = saved(blocks.withColumn("_nth", F.col("before").cast("int")).drop("before"), "draws")

    counts = {r["_source"]: r["n"] for r in draws.groupBy("_source").agg(F.count("*").alias("n")).collect()}
    quotas = [counts.get(i, 0) for i in range(len(sources))]
    shards = max(1, math.ceil(sum(quotas) / shard_blocks))

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, end = shard_quotas(quotas, shards, shard, seed)
                for source, (a, b) in enumerate(zip(first, end)):
                    yield pd.DataFrame({"_source": source, "_nth": np.arange(a, b), "shard": shard})

    dealt = spark.range(shards).mapInPandas(ranges, "_source int, _nth int, shard bigint")
    return plan, sized, draws.join(dealt, ["_source", "_nth"]).drop("_nth")


def _fitting(sized: DataFrame, draws: DataFrame, seed: int) -> DataFrame:
    """The single documents that fill each source up to its target: doc_id, _source, _block.

    Blocks come in the order in which they are drawn, from the partly taken one on, and a
    block's documents in random order. Each document is taken if it still fits.
    """

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        left, taken = rows["_room"].iloc[0], []
        rows = rows.sort_values(["block_turn", "_block", "turn", "doc_id"])
        for row in rows[["doc_id", "_source", "_block", "size"]].itertuples(index=False, name=None):
            if row[3] <= left:
                left -= row[3]
                taken.append(row)
        return pd.DataFrame(taken, columns=["doc_id", "_source", "_block", "size"])

    kind = "doc_id bigint, _source int, _block int, size bigint"
    block_turn = F.xxhash64(F.lit(seed + 1), "_block")
    rows = sized.where("size > 0").select("doc_id", "_source", "_block", "size", block_turn.alias("block_turn"), F.xxhash64(F.lit(seed + 3), "doc_id").alias("turn"))
    part = draws.where("_room is not null").select("_source", "_block", "_room")
    first = saved(rows.join(part, ["_source", "_block"]).groupBy("_source").applyInPandas(fill, kind), "fitting")

    # the room that is left goes on to the blocks after it
    used = first.groupBy("_source").agg(F.sum("size").alias("used"))
    left = part.join(used, "_source", "left").select("_source", F.struct(block_turn, "_block").alias("from"), (F.col("_room") - F.coalesce("used", F.lit(0))).alias("_room"))
    later = rows.join(F.broadcast(left), "_source").where((F.struct("block_turn", "_block") > F.col("from")) & (F.col("size") <= F.col("_room"))).drop("from")
    # of documents of one size only the first can be taken, as many as fill the room; so few rows meet in a task
    same = Window.partitionBy("_source", "size").orderBy("block_turn", "_block")
    counts = later.groupBy("_source", "size", "block_turn", "_block", "_room").agg(F.count("*").alias("n"))
    counts = counts.withColumn("before", F.sum("n").over(same) - F.col("n")).where("before * size < _room")
    near = later.join(counts.select("_source", "_block", "size"), ["_source", "_block", "size"], "left_semi")
    more = saved(near.groupBy("_source").applyInPandas(fill, kind), "fitting")
    return first.unionByName(more).drop("size").distinct()
