"""One job per corpus operator, over a folder of Parquet tables.

Jobs that need a tokenizer read it from the folder that the environment variable
``TOKENIZER_DIR`` names, unless they are given another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import licenses, mixing, pieces, token_files, toxicity
from slotwise.llm.common import table
from slotwise.llm.exact_duplicates import exact_duplicates
from slotwise.llm.near_duplicates import near_duplicates
from slotwise.llm.page_text import page_text
from slotwise.llm.repeated_passages import repeated_passages
from slotwise.llm.search import search
from slotwise.llm.vector_codes import vector_codes
from slotwise.llm.vector_duplicates import vector_duplicates


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = pieces.read_model(_tokenizer_file("piece_bpe_32k.model", tokenizers))
    docs = pieces.encode_and_check(table(spark, folder, "documents").select("doc_id", "text"), model)
    return docs.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of every document."""
    return mixing.taken_words(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text(table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, by a model fitted on the labelled ones that aren't held out."""
    docs = table(spark, folder, "documents")
    model = toxicity.learn(docs, table(spark, folder, "labels"))
    return toxicity.score(docs, model).select("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted")


def token_id_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where the ids of every document lie in the token files, read back from them."""
    with open(_tokenizer_file("byte_bpe_50k.json", tokenizers), encoding="utf-8") as f:
        definition = f.read()
    return token_files.read(token_files.write(table(spark, folder, "documents"), definition))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vector_duplicates(table(spark, folder, "embeddings"), cosine=0.9)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their pairs of neighbouring words."""
    return near_duplicates(table(spark, folder, "documents"), words=2, percent=80)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text."""
    return exact_duplicates(table(spark, folder, "documents"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in all documents."""
    return licenses.license_notices(table(spark, folder, "documents"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for every embedding, with the error it makes."""
    return vector_codes(table(spark, folder, "embeddings"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that begin earlier."""
    return repeated_passages(table(spark, folder, "documents")).drop("kept_text")
