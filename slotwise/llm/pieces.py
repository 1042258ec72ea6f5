"""SentencePiece encoding and decoding.

An Aho-Corasick automaton holds the model's pieces. One pass over a text visits,
at every position, all pieces that end there (the automaton's output links) and
relaxes the best score of that position; following the choices back gives the ids.

For a unigram model every piece may follow every other and scores add up. For a BPE
model a piece may only follow another if merging would have left the border between
them alone. One path fulfils that, and it is the one merging arrives at, so the ids
equal those of the SentencePiece library for both kinds.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import cache, cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.llm.common import spaced_words

SPACE = "▁"
#: Words whose ids a worker remembers; beyond it, it starts anew.
REMEMBERED = 300_000
_UNIGRAM = 1
_NEVER = float("inf")


def _model_type(proto: bytes) -> int:
    """The trainer's model type in a serialized model: 1 unigram (the default), 2 BPE."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (proto[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if proto[at - 1] < 128:
                return value, at

    def field(at: int, end: int, wanted: int):
        while at < end:
            key, at = varint(at)
            start = at
            if key & 7 == 0:
                value, at = varint(at)
            elif key & 7 == 2:
                size, start = varint(at)
                value, at = (start, start + size), start + size
            else:
                value, at = None, at + (8 if key & 7 == 1 else 4)
            if key >> 3 == wanted:
                return value
        return None

    trainer = field(0, len(proto), 2)
    return (trainer and field(*trainer, 3)) or _UNIGRAM


class PieceCoder:
    """Encodes and decodes texts with one SentencePiece model."""

    def __init__(self, proto: bytes):
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.bpe = _model_type(proto) != _UNIGRAM
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        #: What each id stands for in a text.
        self.parts = [b"" if i in special else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        self.parts[model.unk_id()] = " ⁇ ".encode()
        for byte, i in self.bytes.items():
            self.parts[i] = bytes([byte])
        self.table = pa.array(self.parts, pa.large_binary())
        self.unknown = model.unk_id()
        plain = [i for i in range(size) if i not in special and not model.is_byte(i)]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {i: model.get_score(i) for i in plain}
        #: An unknown character costs more than any piece.
        self.unknown_score = min(self.scores.values(), default=0.0) - 10.0
        #: Whether the model puts a space before every text.
        self.prefixed = model.normalize("a").startswith(SPACE)
        #: Whether no piece runs on into the next word, so that words can be encoded one by one.
        self.cut = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.borders: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    @cached_property
    def edges(self) -> dict[int, tuple[list, list] | None]:
        """Of a BPE model's pieces, see `_edges`. Only encoding needs them."""
        return {i: self._edges(p) for p, i in self.ids.items()} if self.bpe else {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for p, i in self.ids.items():
            if not self.bpe or self.edges[i]:
                automaton.add_word(p, (len(p), i))
        automaton.make_automaton()
        return automaton

    def _rank(self, piece: str) -> float:
        i = self.ids.get(piece)
        return _NEVER if i is None else -self.scores[i]

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """The parts that lie at the piece's left and right edge while it is merged.

        Each is (part, rank at which it arises, rank at which it is merged on).
        None if merging the piece's characters does not give the piece.
        """
        parts = list(piece)
        left, right = [(parts[0], -1.0)], [(parts[-1], -1.0)]
        while len(parts) > 1:
            rank, at = min((self._rank(a + b), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 1:
                right.append((parts[-1], rank))
        ends = lambda side: [(x, born, after) for (x, born), after in zip(side, [r for _, r in side[1:]] + [_NEVER])]
        return ends(left), ends(right)

    def _border_stays(self, a: int, b: int) -> bool:
        """Whether merging the characters of piece a and then b leaves exactly a and b."""
        stays = True
        for x, x_born, x_ends in self.edges[a][1]:
            for y, y_born, y_ends in self.edges[b][0]:
                if max(x_born, y_born) < min(x_ends, y_ends):
                    rank = self._rank(x + y)
                    if rank < x_ends and rank <= y_ends and rank != _NEVER:
                        stays = False
        if len(self.borders) >= REMEMBERED:
            self.borders.clear()
        self.borders[a, b] = stays
        return stays

    def _best_path(self, text: str) -> list[int]:
        """The ids of a normalized text by one pass over its characters."""
        size = len(text)
        best: list[float | None] = [None] * (size + 1)
        last: list[tuple[int, int]] = [(0, -1)] * (size + 1)
        best[0] = 0.0
        bpe, scores, borders = self.bpe, self.scores, self.borders

        def reach(end: int) -> float:
            # a position at which no piece ends is reached by one unknown character
            at = end
            while best[at] is None:
                at -= 1
            for at in range(at + 1, end + 1):
                best[at], last[at] = best[at - 1] + self.unknown_score, (1, -1)
            return best[end]

        for end, match in self.automaton.iter(text):
            end += 1
            length, piece = match
            so_far = best[end]
            if bpe and so_far is not None:
                continue  # no second piece can end here
            start = end - length
            before = best[start]
            if before is None:
                before = reach(start)
            if bpe and start:
                previous = last[start][1]
                if previous >= 0:
                    stays = borders.get((previous, piece))
                    if stays is None:
                        stays = self._border_stays(previous, piece)
                    if not stays:
                        continue
            score = before + scores[piece]
            if so_far is None or score > so_far:
                best[end], last[end] = score, match
        reach(size)
        found: list[int] = []
        at = size
        while at:
            length, piece = last[at]
            if piece >= 0:
                found.append(piece)
            elif self.bytes:
                found.extend(self.bytes[b] for b in reversed(text[at - 1].encode()))
            elif not found or found[-1] != self.unknown:  # a run of unknown characters is one id
                found.append(self.unknown)
            at -= length
        return found[::-1]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text as 32-bit integers."""
        text = self.model.normalize(text or "")
        if not text:
            return np.empty(0, np.int32)
        if not self.cut:
            return np.array(self._best_path(text), np.int32)
        first, rest = spaced_words(text.replace(SPACE, " "))
        known = self.known
        found = [self._word(first)]
        for word in rest:
            found.append(known.get(word) or self._word(" " + word))
        return np.frombuffer(b"".join(found), np.int32)

    def _word(self, chunk: str) -> bytes:
        """The ids of a chunk of text; those of a word after a space are remembered."""
        ids = array("i", self._best_path(chunk.replace(" ", SPACE))).tobytes()
        if chunk.startswith(" "):
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[chunk[1:]] = ids
        return ids

    def forget(self) -> None:
        """Free the memory of words and borders."""
        self.known.clear()
        self.borders.clear()

    def decode(self, rows: pa.ListArray) -> list[str]:
        """The texts that lists of ids stand for; a null list gives an empty text."""
        bounds = rows.offsets.to_numpy()
        parts = self.table.take(rows.values[bounds[0] : bounds[-1]])
        # the parts of all rows lie end to end in one buffer
        data = memoryview(parts.buffers()[2] or b"")
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(parts).fill_null(0).to_numpy())])[bounds - bounds[0]]
        texts = [str(data[a:b], "utf-8", "replace") if valid else "" for a, b, valid in zip(ends, ends[1:], rows.is_valid().to_pylist())]
        return [x[1:] if self.prefixed and x.startswith(" ") else x for x in texts]


@cache
def _coder(proto: bytes) -> PieceCoder:
    return PieceCoder(proto)


def read_model(path: str) -> bytes:
    """A model file's bytes. It is a few megabytes at most and is shipped with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def _encoded(coder: PieceCoder, texts: pa.Array) -> pa.ListArray:
    found = [coder.encode(x.as_py()) for x in texts]
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*found, np.empty(0, np.int32)]))


def _decoded(coder: PieceCoder, rows: pa.ListArray) -> pa.Array:
    # a few rows at a time, as the parts of all ids take several times the memory of the texts
    return pa.array([x for at in range(0, len(rows), 100) for x in coder.decode(rows[at : at + 100])], pa.string())


def _with_coder(model: bytes, apply: Callable[[PieceCoder, pa.Array], pa.Array], kind: T.DataType) -> Callable[[Column], Column]:
    """A function of a column; what a coder remembers of words is let go when its task ends."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(model)
        try:
            for batch in batches:
                yield apply(coder, batch)
        finally:
            coder.forget()

    return F.arrow_udf(run, kind)


def encode(docs: DataFrame, model: bytes, text: str = "text", to: str = "piece_ids") -> DataFrame:
    """`docs` with a column of the ids of each whole text.

    Null and empty texts get an empty list. Other columns stay as they are; a column
    already named `to` is replaced. Repeated rows are encoded each.
    """
    return docs.withColumn(to, _with_coder(model, _encoded, T.ArrayType(T.IntegerType()))(F.col(text)))


def decode(docs: DataFrame, model: bytes, ids: str = "piece_ids", to: str = "decoded") -> DataFrame:
    """`docs` with a column of the texts that the ids stand for; null ids give an empty text."""
    return docs.withColumn(to, _with_coder(model, _decoded, T.StringType())(F.col(ids)))


def encode_and_check(docs: DataFrame, model: bytes, text: str = "text", to: str = "piece_ids", check: str = "restored") -> DataFrame:
    """`docs` with the ids of each whole text, and whether they decode to that text.

    Does the work of `encode` and `decode` in one pass, so a task needs one coder and not two.
    """

    def both(coder: PieceCoder, texts: pa.Array) -> pa.StructArray:
        ids = _encoded(coder, texts)
        same = pc.equal(_decoded(coder, ids), texts.fill_null(""))
        return pa.StructArray.from_arrays([ids, same], ["ids", "same"])

    kind = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("same", T.BooleanType())])
    found = docs.withColumn(to, _with_coder(model, both, kind)(F.col(text)))
    return found.withColumn(check, F.col(to)["same"]).withColumn(to, F.col(to)["ids"])
