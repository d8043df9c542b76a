"""The corpus jobs over a folder of tables: each reads its whole table, runs
its operator with production settings and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm import (
    bpe,
    clustering,
    credentials,
    innerproduct,
    language,
    lattice,
    licenses,
    mixing,
    neardup,
    packing,
    quality,
    ranking,
)
from casaflow.session import materialize


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def crc_of(id_col: str, parts: int) -> F.Column:
    """The fold of a row: CRC-32 of its id's decimal digits, modulo ``parts``."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.tokenize(docs, tokenizer_path()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(crc_of("doc_id", 5) == 0, F.lit(False))
    model = language.learn(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = table(spark, data_dir, "documents")
    sized = materialize(
        docs.select(
            F.col("doc_id").alias("id"),
            "source",
            mixing.word_count(F.col("text")).alias("size"),
        ),
        "sizes",
    )
    plan = materialize(mixing.source_plan(sized), "sources")
    return mixing.copies(sized, plan).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken"
    )


def span_list(spans: F.Column) -> F.Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, digest of the plain ones, all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = credentials.find_secrets(docs).drop("text")
    plain = F.filter("secret_spans", lambda s: s["kind"].isin([*credentials.STRONG]))

    def count(kind: str) -> F.Column:
        of_kind = F.filter("secret_spans", lambda s: s["kind"] == kind)
        return F.size(of_kind).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in credentials.STRONG],
        F.sha2(span_list(plain).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("secret_spans")).alias("spans"),
    )


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all vectors with equal labels."""
    return lattice.link_vectors(table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    found = neardup.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", "class_id", "kept")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best inner products for every fiftieth vector, against all."""
    vectors = table(spark, data_dir, "embeddings")
    return innerproduct.top_products(vectors, F.col("vec_id") % 50 == 0)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_notices(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    figures = quality.statistics(F.col("text"))
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = materialize(docs.withColumns(figures).drop("text"), "statistics")
    held_out = F.coalesce(crc_of("doc_id", 3) == 1, F.lit(False))
    labels = table(spark, data_dir, "labels").select("doc_id", "quality")
    labelled = labels.where("quality IS NOT NULL").where(~held_out).join(found, "doc_id")
    model = quality.learn_rules(labelled, [*figures], "quality")
    return found.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best documents for every benchmark item, to find leaked passages."""
    docs = table(spark, data_dir, "documents")
    return ranking.top_documents(docs, table(spark, data_dir, "benchmark"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector, with a digest of the cluster's centroid."""
    found = clustering.cluster_vectors(table(spark, data_dir, "embeddings"))
    centroid = F.array_join("centroid", ",").cast("binary")
    return found.withColumn("centroid_sha256", F.sha2(centroid, 256)).drop("centroid")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_path())
