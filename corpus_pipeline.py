"""Prepare a documents table for language-model training, in stages that are each written before the next begins.

``run`` reads ``documents`` from a folder of tables, drops poor texts and texts of no known language,
keeps one of each group of near-duplicates, removes passages that occur again, and packs what is left
into training sequences. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.llm import jobs, language, line_rules, packing, passages, simhash
from adsight.llm.texts import stored
from adsight.sources.tables import read_raw

LEAST_CONFIDENCE = 0.5
#: Texts without blanks have few words, so long runs of bytes count too.
REPEATED = (passages.LONG_RUN, passages.Window(51, words=True))


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars``, where the table has it, brought up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def _apart(docs: DataFrame) -> DataFrame:
    """The text beside all other columns in one, so that no operator's columns can meet them."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("~others"), "text")


def _together(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*("text" if c == "text" else F.col("~others")[c].alias(c) for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that are short, repetitive or lose too much."""
    cleaned = line_rules.clean(_apart(docs)).where("kept").withColumn("text", F.col("cleaned_text"))
    return _measured(_together(cleaned, docs))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, and name it where ``lang`` is null.

    Without any labelled text there is nothing to learn languages from: all documents with a letter
    stay then, and ``lang`` stays as it is.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_apart(docs), model, keep_text=True)
    sure = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_CONFIDENCE))
    named = F.col("~others").withField("lang", F.coalesce(F.col("~others")["lang"], "lang_pred"))
    return _together(sure.withColumn("~others", named), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, with the smallest id."""
    return simhash.keep_one(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of over 50 words, or of 400 bytes or more, that occur again. Documents that lose everything stay, with an empty text."""
    return _measured(passages.remove_repeated(docs, windows=REPEATED))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens."""
    return packing.pack_texts(docs, jobs.tokenizer_file("word_bpe_49k.json").read_text())


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", known_language),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing the result of each in the shared checkpoint folder."""
    docs = read_raw(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
