"""The text operators applied to the tables of one folder, each with its production settings."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import (
    bpe,
    fingerprints,
    language,
    merkle,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    quality,
    ranking,
    repetition,
    sharding,
)
from loanbook.llm.storage import stored

#: Score from which a document counts as good.
GOOD = 0.3


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    return sharding.balanced_shards(table(spark, sf_dir, "documents"), 16)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and quality score of every document, learned from the labels outside the held-out fifth."""
    features = stored(quality.text_statistics(docs))
    model = quality.train_quality_model(features, labels.where(language.learning_rows()))
    return quality.score_quality(features, model)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, with the held-out ones marked."""
    scores = quality_scores(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    predicted = (F.col("score") >= GOOD).cast("int").alias("predicted")
    return scores.select("doc_id", (~language.learning_rows()).alias("held_out"), "score", predicted)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded: token counts and digests."""
    return bpe.token_digests(table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 2048, end_token=0)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language and language spans of every document, with the held-out ones marked."""
    docs = table(spark, sf_dir, "documents")
    found = language.identify_languages(docs, language.train_language_model(docs.where(language.learning_rows())))
    return found.select("doc_id", (~language.learning_rows()).alias("held_out"), "lang_pred", "score", "spans")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents"), words=5, percent=75)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one, among all others."""
    vectors = table(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprints.edit_fingerprints(table(spark, sf_dir, "documents"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of exact kinds, their digest, and all spans."""
    found = personal_data.find_personal_data(table(spark, sf_dir, "documents"))
    counts = [F.size(F.filter("found", _is(kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.FORMS]
    exact = F.filter("found", lambda s: s["kind"].isin(*personal_data.FORMS))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.spans_as_text(exact), 256).alias("base_sha256"),
        personal_data.spans_as_text(F.col("found")).alias("spans"),
    )


def _is(kind: str):
    return lambda span: span["kind"] == kind


def document_repetition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition in every document, and whether to keep it."""
    return repetition.repetition_rules(table(spark, sf_dir, "documents"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 documents that fit each benchmark item best."""
    return ranking.rank_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), k=10)


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's proof under one root hash, checked against a copy in which a third of the texts lost their capitals."""
    docs = table(spark, sf_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)

    def leaf(text: Column) -> Column:
        return merkle.record_hash(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)

    records = docs.select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("key"), leaf(F.col("text")).alias("digest"), F.when(altered, leaf(lowered)).alias("copy")
    )
    found = merkle.manifest(records)
    return found.select(
        F.col("key").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        merkle.siblings_hash(F.col("path")).alias("proof_sha256"),
        merkle.folded(F.coalesce("copy", "digest"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
