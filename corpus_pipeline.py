"""From raw documents to training tokens: language, near-duplicates, personal data, mixing, tokens.

Each stage takes the session, the documents that the stage before it kept, and
the extract folder, and returns a table.  Stages are written as Parquet in the
shared folder, so a lost executor costs no more than its part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.byte_pairs import token_ids
from crashlens.llm.language import UNDETERMINED, language_model, predict_language
from crashlens.llm.mixing import mix_sources
from crashlens.llm.near_duplicates import near_duplicate_classes
from crashlens.llm.personal_data import redact, with_spans
from crashlens.llm.tables import Scratch, read, with_keys

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, such as null texts and texts without letters; fill in missing languages.

    Where no document has a language to learn from, missing ones stay null.
    """
    model = language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    guess = docs.withColumn("_guess", predict_language(model, F.col("text")))
    kept = guess.where(F.col("_guess.lang") != UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", "_guess.lang")).select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    classes = near_duplicate_classes(docs)
    scratch = Scratch(spark, "one-of-each")
    gone = scratch.save(classes.where("not kept").select("doc_id"), "gone")
    return with_keys(docs, gone, "doc_id", "left_anti").select(*COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by marks."""
    marked = with_spans(docs).withColumn("text", redact(F.col("text"), F.col("spans")))
    return marked.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of smaller sources, so that the sources reach their target weights."""
    return mix_sources(docs).select(*COLUMNS)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: doc_id, source, n_tokens, token_ids."""
    ids = docs.select("doc_id", "source", token_ids(spark, F.col("text"), states=20_000, pieces=50_000).alias("token_ids"))
    return ids.select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("mixing", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    scratch = Scratch(spark, "corpus")
    docs, before = read(spark, folder, "documents"), None
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name)
        if before:
            scratch.drop(before)
        before = name
    return docs
