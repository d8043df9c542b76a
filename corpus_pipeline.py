"""From raw documents to training tokens, in five stages.

Each stage takes all documents that the one before it kept and returns the
same columns; the last one returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm import bpe, credentials, language, mixing, neardup
from casaflow.llm.queries import tokenizer_path
from casaflow.session import materialize

# A given language is only replaced if the model is as sure as this of another.
SURE = 0.9


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write each document's language into ``lang``; drop documents without a
    letter or in none of the languages that ``lang`` had.

    The model learns from the given labels, fills in missing ones and corrects
    wrong ones where it is sure.  If there are none, every document with a letter
    stays as it is.
    """
    model = language.learn(docs)
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(
        docs, model, language_col="found_language_", score_col="found_score_", fits_col="found_fits_"
    )
    given = F.when(F.col("found_score_") < SURE, F.col("lang"))
    return (
        found.where("found_fits_")
        .withColumn("lang", F.coalesce(given, "found_language_"))
        .select(docs.columns)
    )


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates.

    A null text has no duplicates and stays.  Null ids count as one id here,
    so of repeated rows one stays.
    """
    no_id = F.lit(-(2**63))
    keys = neardup.near_duplicates(docs).where("kept AND text_key IS NOT NULL")
    keys = keys.select(F.coalesce("doc_id", no_id).alias("kept_id_"), F.col("text_key").alias("kept_key_"))
    marked = docs.where("text IS NOT NULL").withColumns(
        {
            "kept_id_": F.coalesce(F.col("doc_id").cast("long"), no_id),
            "kept_key_": F.xxhash64("text"),
        }
    )
    kept = marked.join(keys.distinct(), ["kept_id_", "kept_key_"])
    kept = kept.dropDuplicates(["kept_id_", "kept_key_"]).select(docs.columns)
    return kept.union(docs.where("text IS NULL"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of each secret; ``n_chars`` follows the new text."""
    found = credentials.find_secrets(docs, spans_col="found_spans_")
    text = credentials.redacted(F.col("text"), F.col("found_spans_"))
    some = F.size("found_spans_") > 0
    length = F.when(some, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("text", text).withColumn("n_chars", length).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target words;
    running text is taken more often than lists of figures and symbols."""
    sized = docs.select(
        F.struct(*docs.columns).alias("document"),
        F.col("doc_id").alias("id"),
        "source",
        mixing.word_count(F.col("text")).alias("size"),
        mixing.plainness(F.col("text")).alias("plainness"),
    )
    sizes = materialize(sized.drop("document"), "sizes")
    plan = materialize(mixing.source_plan(sizes, preference="plainness"), "sources")
    taken = mixing.copies(sized, plan, "plainness").where("copies > 0")
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return taken.select("document", copy).select("document.*")


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    found = bpe.tokenize(docs.select("doc_id", "lang", "source", "text"), tokenizer_path())
    return found.drop("text").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored once."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
