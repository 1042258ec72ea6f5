"""Piece and token coding against the libraries' own results. Texts are made up."""

import os
import random
import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from slotwise.llm import pieces, token_files

ODD = ["", " ", "a", "  two  spaces ", "line\n\n  next\tx", "é本🙂​", "don't STOP 123,456", "<s> <|endoftext|>", "a  <|endoftext|>b <|endoftext|> c", "word " * 3000]


def texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ODD + ["".join(rng.choice("aaabcdehilnorst   \n.,'é1本") for _ in range(rng.randint(0, 40))) for _ in range(n)]


def test_pieces_equal_the_library_and_decode(tokenizers):
    proto = pieces.read_model(os.path.join(tokenizers, "piece_bpe_32k.model"))
    coder, library = pieces.PieceCoder(proto), sentencepiece.SentencePieceProcessor(model_proto=proto)
    found = [coder.encode(text).tolist() for text in texts(3000)]
    assert found == [library.encode(text) for text in texts(3000)]
    rows = pa.array([None, *found], pa.list_(pa.int32()))
    assert coder.decode(rows) == ["", *texts(3000)]
    assert coder.decode(rows[5:9]) == texts(3000)[4:8]


def unigram_model(scores: dict[str, float]) -> bytes:
    """A serialized unigram model without normalization."""
    block = lambda number, data: bytes([number << 3 | 2]) + (bytes([len(data)]) if len(data) < 128 else bytes([len(data) & 127 | 128, len(data) >> 7])) + data
    piece = lambda text, score, kind: block(1, block(1, text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([0x18, kind]))
    found = piece("<unk>", 0, 2) + b"".join(piece(p, s, 1) for p, s in scores.items())
    return found + block(2, b"\x18\x01") + block(3, block(1, b"identity") + b"\x18\x01\x20\x00\x28\x01")


def test_unigram_pieces_have_the_best_score(tokenizers):
    rng = random.Random(2)
    scores = {"▁": -3.1, **{c: -4 - rng.random() for c in "abc"}}
    scores |= {"".join(rng.choice("▁abc") for _ in range(rng.randint(2, 4))): -5 - 3 * rng.random() for _ in range(40)}
    proto = unigram_model(scores)
    coder, library = pieces.PieceCoder(proto), sentencepiece.SentencePieceProcessor(model_proto=proto)
    for _ in range(500):
        text = "".join(rng.choice("abc x") for _ in range(rng.randint(0, 12)))
        assert coder.encode(text).tolist() == library.encode(text), text


def test_piece_columns(docs, tokenizers):
    model = pieces.read_model(os.path.join(tokenizers, "piece_bpe_32k.model"))
    rows = pieces.decode(pieces.encode(docs([(1, None), (2, "some text"), (2, "some text")]), model), model)
    assert rows.columns == [*docs([]).columns, "piece_ids", "decoded"]
    assert sorted((r.doc_id, len(r.piece_ids) > 0, r.decoded) for r in rows.collect()) == [(1, False, ""), (2, True, "some text"), (2, True, "some text")]
    assert pieces.encode(docs([]), model).count() == 0
    checked = pieces.encode_and_check(docs([(1, None), (2, "some text"), (3, "two\u2009 spaces")]), model)
    assert checked.columns == [*docs([]).columns, "piece_ids", "restored"]
    assert [(r.doc_id, r.restored) for r in checked.orderBy("doc_id").collect()] == [(1, True), (2, True), (3, True)]
    assert checked.select("piece_ids").collect() == pieces.encode(checked, model).select("piece_ids").collect()


@pytest.mark.parametrize("size", [0, 1, 59, 60, 1023, 1024, 1025, 9000])
@pytest.mark.parametrize("top", [1, 2, 300, 50_000, 2**32])
def test_packed_ids_come_back(size, top):
    ids = np.random.default_rng(size).integers(0, top, size, dtype=np.uint32)
    ids[: size // 50] = 2**32 - 1
    doc_ids, sizes, found = token_files.from_segment(token_files.to_segment(np.array([7]), np.array([size]), ids))
    assert (doc_ids.tolist(), sizes.tolist(), found.tolist()) == ([7], [size], ids.tolist())


def test_token_files_hold_all_ids_in_order(docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [(900 - 3 * i, t) for i, t in enumerate(texts(200))] + [(1000, None)]
    with open(path, encoding="utf-8") as f:
        got = token_files.read(token_files.write(docs(rows), f.read())).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(got, sorted(rows), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_put_documents_without_an_id_last(docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        got = token_files.read(token_files.write(docs([(None, "no id"), (7, "seven"), (None, None), (-1, "x <|endoftext|>")]), f.read())).orderBy("start").collect()
    assert [r.doc_id for r in got] == [-1, 7, None, None]
    assert library.encode("<|endoftext|>", add_special_tokens=False).ids == [50256]
    assert got[0].n_tokens == len(library.encode("x <|endoftext|>", add_special_tokens=False).ids) + 1 == 4
    assert sorted(r.n_tokens for r in got[2:]) == [1, 3]


def test_a_full_segment_takes_little_memory():
    ids = np.random.default_rng(1).integers(0, 50_000, token_files.SEGMENT).astype(np.uint32)
    tracemalloc.start()
    try:
        data = token_files.to_segment(np.array([1]), np.array([len(ids)]), ids)
        assert (token_files.from_segment(data)[2] == ids).all()
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()


def test_only_words_out_of_use_are_forgotten(tokenizers, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 400)
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        coder = token_files.WordTokenizer(f.read())
    library, learned, learn = Tokenizer.from_file(path), [], coder._learn
    monkeypatch.setattr(coder, "_learn", lambda words: (learned.extend(words), learn(words)))
    for batch in range(4):
        rows = [f"start often w{batch}x{i}" for i in range(500)]
        ids, sizes = coder.encode(pa.array(rows))
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [x.ids for x in library.encode_batch(rows, add_special_tokens=False)]
        assert len(coder.known) == 501
    assert learned.count("often") == 1
