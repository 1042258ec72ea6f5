"""Token ids of a corpus as compact binary segments.

Ids are packed by Simple-8b: each 64-bit word starts with a 4-bit selector that says how
many ids share the other 60 bits. Ids too wide for a word to be worth sharing are
escaped: their slot holds 0 and a list at the segment's end has position and id. Words
never run across blocks of `BLOCK` ids, and each segment lists the word at which every
block starts, so all blocks can be packed and unpacked side by side.

Segments are kept as binary values of a Parquet table, one row each. Spark commits
such a table as a whole and writes it to any store the cluster has, so a retried task
leaves nothing behind.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotwise.llm.common import saved, spaced_words

BLOCK = 1024
#: Ids after which a segment is closed. Documents are never split.
SEGMENT = 1 << 18
ESCAPE_BITS = 20
#: Ids in a word by selector; each has 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
#: Words whose ids are remembered.
REMEMBERED = 500_000
#: Documents whose words are encoded together.
TOGETHER = 2048
#: Texts that the tokenizer gets at once. What it returns takes many times the room of the ids.
AT_ONCE = 100
#: Bits of ids up to the first one that is escaped.
_BITS = np.frexp(np.arange((1 << ESCAPE_BITS) + 1))[1].astype(np.uint8)
_PLAIN = re.compile(r"\S+").fullmatch
_HEAD = np.dtype([("ids", "<u4"), ("docs", "<u4"), ("words", "<u4"), ("escapes", "<u4"), ("unnamed", "<u4")])


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block, and the escapes (position, id) of 32-bit ids."""
    size = len(ids)
    bits = _BITS[np.minimum(ids, len(_BITS) - 1)]
    wide = np.flatnonzero(bits > ESCAPE_BITS)
    escapes = np.stack([wide, ids[wide]], 1).astype("<u4")
    values = np.concatenate([ids.astype(np.uint64), np.zeros(COUNTS[0], np.uint64)])
    bits[wide], values[wide] = 0, 0
    # the selector that packs most ids from each position on
    selector = np.full(size, len(COUNTS) - 1, np.uint8)
    widest, reach = np.concatenate([bits, np.zeros(COUNTS[0], np.uint8)]), 1
    padded = widest.copy()
    for s in range(len(COUNTS) - 2, -1, -1):
        for k in range(reach, COUNTS[s]):
            np.maximum(widest[:size], padded[k : k + size], out=widest[:size])
        reach = COUNTS[s]
        selector[widest[:size] <= WIDTHS[s]] = s
    # walk through all blocks at once, a word each at a time
    at = np.arange(0, size, BLOCK)
    ends, block = np.minimum(at + BLOCK, size), np.arange(len(at))
    steps = []
    while len(at):
        steps.append((block, at, ends))
        after = at + COUNTS[selector[at]]
        more = after < ends
        at, ends, block = after[more], ends[more], block[more]
    if not steps:
        return np.empty(0, "<u8"), np.empty(0, "<u4"), escapes
    block, at, ends = (np.concatenate(x) for x in zip(*steps))
    # the words of a block lie together, in the order of the steps
    per_block = np.bincount(block)
    starts = np.cumsum(per_block) - per_block
    order = np.empty(len(at), np.int64)
    order[starts[block] + np.repeat(np.arange(len(steps)), [len(x) for x, _, _ in steps])] = np.arange(len(at))
    at, ends = at[order], ends[order]
    chosen = selector[at]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        own = np.flatnonzero(chosen == s)
        slots = at[own, None] + np.arange(COUNTS[s])
        shifts = (np.arange(COUNTS[s]) * WIDTHS[s]).astype(np.uint64)
        words[own] |= np.bitwise_or.reduce(np.where(slots < ends[own, None], values[slots], 0).astype(np.uint64) << shifts, 1)
    return words.astype("<u8"), starts.astype("<u4"), escapes


def unpack(words: np.ndarray, starts: np.ndarray, escapes: np.ndarray, size: int) -> np.ndarray:
    """The ids that `pack` was given."""
    ids = np.zeros(size + COUNTS[0], np.uint32)
    chosen = (words >> np.uint64(60)).astype(np.uint8)
    counts = COUNTS[chosen]
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words)).astype(np.int64)))
    at = before - before[starts][block] + block * BLOCK if len(words) else before
    ends = np.minimum((block + 1) * BLOCK, size)
    for s in np.unique(chosen):
        own = np.flatnonzero(chosen == s)
        shifts = (np.arange(COUNTS[s]) * WIDTHS[s]).astype(np.uint64)
        found = (words[own, None] >> shifts) & np.uint64((1 << int(WIDTHS[s])) - 1)
        slots = at[own, None] + np.arange(COUNTS[s])
        inside = slots < ends[own, None]
        ids[slots[inside]] = found[inside]
    ids[escapes[:, 0]] = escapes[:, 1]
    return ids[:size]


def to_segment(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """A segment: header, document ids and sizes, block starts, words, escapes.

    Documents whose id is masked come last; the header has their number.
    """
    words, starts, escapes = pack(ids)
    head = np.array([(len(ids), len(sizes), len(words), len(escapes), np.ma.count_masked(doc_ids))], _HEAD)
    return b"".join(x.tobytes() for x in (head, np.ma.filled(doc_ids, 0).astype("<i8"), sizes.astype("<u4"), starts, words, escapes))


def from_segment(data: bytes) -> tuple[np.ma.MaskedArray, np.ndarray, np.ndarray]:
    """The document ids (masked where there is none), sizes and ids of a segment."""
    head, at = np.frombuffer(data, _HEAD, 1)[0], _HEAD.itemsize

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, count, at)
        at += found.nbytes
        return found

    doc_ids, sizes = take("<i8", head["docs"]), take("<u4", head["docs"])
    doc_ids = np.ma.array(doc_ids, mask=np.arange(len(doc_ids)) >= len(doc_ids) - int(head["unnamed"]))
    starts, words = take("<u4", -(-int(head["ids"]) // BLOCK)), take("<u8", head["words"])
    return doc_ids, sizes, unpack(words, starts, take("<u4", 2 * head["escapes"]).reshape(-1, 2), int(head["ids"]))


class WordTokenizer:
    """A byte-level BPE tokenizer that remembers the ids of words.

    When it has too many, it forgets those that the batch at hand doesn't use. Most distinct
    words of a large corpus are rare, so the frequent ones stay.

    Its split pattern always cuts before a space that follows a character other than
    white space, so a text's ids are those of its parts between such places.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        #: Whether an id's token starts with a space.
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def _encode(self, chunks: list[str]) -> list[bytes]:
        few = (chunks[at : at + AT_ONCE] for at in range(0, len(chunks), AT_ONCE))
        return [np.array(x.ids, "<u4").tobytes() for texts in few for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all whole texts, one after the other, and how many each has.

        With `end_id`, every text is followed by it. Arrow cuts the texts, numbers their
        distinct words and puts the ids together, so only distinct words are touched one by one.
        """
        words, sizes = self._words(texts)
        starts = np.cumsum(sizes) - sizes
        coded = words.dictionary_encode()
        number = coded.indices.to_numpy()
        # the first word of a text follows no space and has ids of its own
        uses = np.bincount(number, minlength=len(coded.dictionary)) - np.bincount(number[starts], minlength=len(coded.dictionary))
        after_space = uses > 0
        distinct = coded.dictionary.filter(pa.array(after_space)).to_numpy(False).tolist()
        known = self.known
        if len(known) > REMEMBERED:
            self.known = known = {w: known[w] for w in distinct if w in known}
        self._learn([w for w in distinct if w not in known])
        end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        table = pa.array([*map(known.__getitem__, distinct), *self._encode(words.take(pa.array(starts)).to_pylist()), end], pa.binary())
        number = (np.cumsum(after_space) - 1)[number]
        number[starts] = len(distinct) + np.arange(len(starts))
        number = np.insert(number, starts + sizes, len(table) - 1)
        parts = table.take(pa.array(number))
        lengths = pc.binary_length(parts).to_numpy() // 4
        ids = np.frombuffer(parts.buffers()[2] or b"", "<u4", int(lengths.sum()))
        return ids, np.add.reduceat(lengths, starts + np.arange(len(starts))) if len(starts) else lengths

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The chunks of all texts that `spaced_words` gives, and how many each text has."""
        odd = pc.match_substring_regex(texts, r"[\s\v\x1c-\x1f\x{85}\p{Z}] ").to_numpy(False)
        cut = pc.split_pattern(texts, " ")
        if not odd.any():
            return cut.flatten(), pc.list_value_length(cut).to_numpy().astype(np.int64)
        rows = [(lambda first, rest: [first, *rest])(*spaced_words(x)) for x in texts.filter(pa.array(odd)).to_pylist()]
        order = np.empty(len(texts), np.int64)
        order[~odd], order[odd] = np.arange((~odd).sum()), (~odd).sum() + np.arange(odd.sum())
        cut = pa.concat_arrays([cut.filter(pa.array(~odd)), pa.array(rows, cut.type)]).take(pa.array(order))
        return cut.flatten(), pc.list_value_length(cut).to_numpy().astype(np.int64)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words that follow a space.

        Words free of white space are encoded many to a text, whose ids are then cut
        at the tokens that start with a space: there is one for each word.
        """
        plain, rest = [], []
        for word in words:
            (plain if _PLAIN(word) else rest).append(word)
        texts = [" " + " ".join(plain[at : at + 100]) for at in range(0, len(plain), 100)]
        ids = np.frombuffer(b"".join(self._encode(texts)), "<u4")
        cuts = np.append(np.flatnonzero(self.spaced[ids]), len(ids)).tolist()
        raw = ids.tobytes()
        self.known.update((w, raw[4 * a : 4 * b]) for w, a, b in zip(plain, cuts[:-1], cuts[1:], strict=True))
        self.known.update(zip(rest, self._encode([" " + w for w in rest])))


@cache
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def write(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode every whole text, and write its ids and `end_id` in ascending `doc_id` order.

    `tokenizer` is the JSON definition of a byte-level BPE tokenizer. Returns the written
    table: part, seq (of the segment in its part), n_ids, data. Null texts count as empty.
    Rows without a `doc_id` come last, in the order of a hash of their text.
    """
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("doc_id").asc_nulls_last(), F.when(F.col("doc_id").isNull(), F.xxhash64("text"))]
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, seq, part, waiting, size = _tokenizer(tokenizer), 0, None, [], 0

        def close() -> pa.RecordBatch:
            doc_ids, sizes, ids = (np.ma.concatenate(x) if isinstance(x[0], np.ma.MaskedArray) else np.concatenate(x) for x in zip(*waiting))
            data = to_segment(doc_ids, sizes, ids)
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "seq": pa.array([seq], pa.int32()), "n_ids": [int(sizes.sum())], "data": pa.array([data], pa.binary())})

        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                rows = batch.slice(at, TOGETHER)
                part = rows["part"][0].as_py()
                ids, sizes = coder.encode(rows["text"], end_id)
                named = np.ma.array(rows["doc_id"].fill_null(0).to_numpy(), mask=rows["doc_id"].is_null().to_numpy(False))
                ends = np.cumsum(sizes)
                # a segment ends with the document that fills it
                begin = 0
                while begin < len(sizes):
                    done = int(ends[begin - 1]) if begin else 0
                    end = min(int(np.searchsorted(ends, done + SEGMENT - size)) + 1, len(sizes))
                    waiting.append((named[begin:end], sizes[begin:end], ids[done : int(ends[end - 1])]))
                    size += int(ends[end - 1]) - done
                    begin = end
                    if size >= SEGMENT:
                        yield close()
                        seq, waiting, size = seq + 1, [], 0
        if waiting:
            yield close()

    return saved(ordered.mapInArrow(segments, "part int, seq int, n_ids bigint, data binary"), "token-ids")


def read(segments: DataFrame) -> DataFrame:
    """One row per document of a written table: doc_id, start, n_tokens, ids_crc32.

    `start` is the number of ids of all documents before it; the checksum covers the
    document's ids as little-endian 32-bit integers, its end id included.
    """
    # one row per part, so the running total over all parts stays small
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = Window.partitionBy("part").orderBy("seq")
    starts = segments.select("part", "seq", (F.sum("n_ids").over(within) - F.col("n_ids")).alias("inside")).join(parts, "part").select("part", "seq", (F.col("before") + F.col("inside")).alias("start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, data in zip(batch["start"], batch["data"]):
                doc_ids, sizes, ids = from_segment(data)
                ends = np.cumsum(sizes, dtype=np.int64)
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pd.DataFrame({"doc_id": pd.arrays.IntegerArray(doc_ids.data.astype(np.int64), doc_ids.mask), "start": start + ends - sizes, "n_tokens": sizes.astype(np.int64), "ids_crc32": crc})

    return segments.join(starts, ["part", "seq"]).select("start", "data").mapInPandas(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
