"""From raw documents to packed training sequences.

Each stage works on all documents that the one before kept, and its result is
written to a new folder in ``spark.checkpoint.dir`` before the next begins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm import language, near_duplicates, packing, personal_data, queries
from loanbook.session import ensure_checkpoint_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Share of a document's words that its main language must hold. Even three languages in equal parts pass;
#: held-out documents score 0.6 and more.
KNOWN = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, and those mostly in scripts that no learned language uses."""
    model = language.train_language_model(docs)
    unknown = language.identify_languages(docs, model).where((F.col("lang_pred") == "und") | (F.col("score") < KNOWN)).select("doc_id")
    return docs.join(unknown, "doc_id", "left_anti").select(*COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    poor = queries.quality_scores(docs, queries.table(spark, sf_dir, "labels")).where(F.col("score") < queries.GOOD)
    return docs.join(poor.select("doc_id"), "doc_id", "left_anti").select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Rows that repeat with their doc_id and text, or without a doc_id, count once.
    Different texts under one doc_id stay.
    """
    others = near_duplicates.near_duplicates(docs).where("component_id != doc_id").select(F.col("doc_id").alias("place"))
    # Texts without a doc_id are dealt out by their hash.
    placed = docs.withColumn("place", F.coalesce("doc_id", F.xxhash64("text")))
    found = (placed["place"] == others["place"]) & placed["doc_id"].isNotNull()
    same = Window.partitionBy("place", "doc_id", "text").orderBy("lang", "source", "n_chars")
    kept = placed.join(others, found, "left_anti").withColumn("copy", F.row_number().over(same))
    return kept.where("copy = 1").select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind; every document stays."""
    clean = personal_data.mask_personal_data(docs.select(*COLUMNS))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"), 2048, end_token=0)


STAGES = [
    ("languages", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
