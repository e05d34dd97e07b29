"""The corpus operators over a folder of tables: each job takes a session and the folder, and reads ``documents`` whole.

Tokenizer files come from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.llm import language, line_rules, packing, passages, pieces, quality_model, shared_lines, shards, simhash, syncmers, token_counts
from adsight.sources.tables import read_raw

SHARD_BYTES = 64 * 1024 * 1024


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, source: str) -> DataFrame:
    return read_raw(spark, source, "documents").select("doc_id", "text", "lang")


def _fold(folds: int) -> Column:
    """A stable fold for each document. Rows without an id have none and are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, source)
    model = language.fit(docs.where(_fold(3) != 1))
    rows = docs.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(True)).alias("held_out"), "text")
    return language.identify(rows, model)


def document_rules(spark: SparkSession, source: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it survives line-first cleaning."""
    found = line_rules.clean(_documents(spark, source).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """The shard of every document, none with over 64 MiB of text."""
    return shards.shard(_documents(spark, source), SHARD_BYTES)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """The SimHash of every document and its group of near-duplicates."""
    return simhash.near_duplicates(_documents(spark, source))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """The quality score of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, source).select("doc_id", "text")
    model = quality_model.fit(docs, read_raw(spark, source, "labels").where(_fold(4) != 2))
    return quality_model.score(docs.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(True)).alias("held_out"), "text"), model)


def document_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Exact byte-level BPE token counts of every document, and whether it exceeds 1024 tokens."""
    vocabulary = tokenizer_file("byte_bpe_50k.json").read_text()
    return token_counts.count_tokens(_documents(spark, source).select("doc_id", "text"), vocabulary)


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return packing.pack_texts(_documents(spark, source), tokenizer_file("word_bpe_49k.json").read_text())


def piece_round_trips(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    return pieces.round_trip(_documents(spark, source).select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model").read_bytes())


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Syncmer fingerprints of every document, compared with an edited form and with the next document."""
    return syncmers.compare_with_next(_documents(spark, source))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """How much of every document lies in passages of 400 bytes that occur again anywhere."""
    return passages.removal_report(_documents(spark, source))


def document_lines(spark: SparkSession, source: str) -> DataFrame:
    """How many lines each document loses because three or more documents hold them, and a digest of what stays."""
    found = shared_lines.drop_shared_lines(_documents(spark, source).select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
