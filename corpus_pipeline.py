"""Build a tokenized training mix from raw documents: filter, deduplicate, redact PII, resample and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage except the last
returns exactly the document schema, so a stage can be skipped or rerun from the previous stage's output.
Null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, length, sha2, size, when

from costlane.llm import bpe
from costlane.llm.frames import read_table, materialise
from costlane.llm.minhash import MinHash, drop_near_duplicates
from costlane.llm.mixing import CorpusInventory, explode_samples
from costlane.llm.pii import Sanitiser
from costlane.llm.queries import (
    MIN_QUALITY,
    load_default_vocabulary,
    train_quality_model,
    weighted_targets,
    word_count,
)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Keep all if none is labelled."""
    scored = train_quality_model(docs, sf_dir).score(docs)
    return scored.filter(col("score") >= MIN_QUALITY).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates (80% five-word shingle similarity), keeping the lowest id per cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), MinHash(shingle_words=5, similarity=0.8)
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it. Keep every row and update ``n_chars`` for redacted text."""
    sanitised = Sanitiser().sanitise(docs.select(DOCUMENT_COLUMNS))
    n_chars = when(size("spans") > 0, length("sanitised")).otherwise(col("n_chars"))
    return sanitised.withColumns({"text": col("sanitised"), "n_chars": n_chars}).select(
        DOCUMENT_COLUMNS
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, targeting the input word count. A document keeps its id and appears up to 3 times."""
    inventory = CorpusInventory.take(
        docs.select(DOCUMENT_COLUMNS), array("source"), word_count()
    )
    return explode_samples(inventory.mix(weighted_targets(inventory))).select(
        DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids``, with the token count and a SHA-256 hash of the decoded text."""
    return bpe.round_trip(docs, load_default_vocabulary()).select(
        *("doc_id", "lang", "source", "token_ids"),
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("pii", hide_personal_data),
    ("mix", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
