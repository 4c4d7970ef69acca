"""Predefined queries that run the corpus operators on a directory of tables.

Each takes ``(spark, data_dir)``, applies one operator to a whole table and reports on every row. Large outputs, such as
texts and token lists, are returned as SHA-256 digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

import os
from fractions import Fraction
from itertools import cycle
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    regexp_count,
    sha2,
    size,
    transform,
    zeroifnull,
)

from costlane.llm import bpe
from costlane.llm.embedding_dedup import find_near_duplicate_vectors
from costlane.llm.frames import read_table, materialise
from costlane.llm.minhash import MinHash, cluster_near_duplicates
from costlane.llm.mixing import CorpusInventory, Source
from costlane.llm.pii import DETECTORS, GENERALISED, REMOVED, Sanitiser
from costlane.llm.pivot_search import PivotIndex, quantize
from costlane.llm.quality import QualityModel, train
from costlane.llm.substring_dedup import remove_repeated_windows
from costlane.llm.suffix_dedup import remove_repeated_bytes
from costlane.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    is_thin_content,
    classify_urls,
)
from costlane.llm.words import WORD_PATTERN
from costlane.operators.groups import join_null_safe

# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with its source's size and target."""
    doc_sizes = materialise(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    inventory = CorpusInventory.take(doc_sizes, array("source"), col("size"))
    sizes = inventory.source_sizes
    targets = weighted_targets(inventory)
    plan = pa.table(
        [
            list(sizes),
            list(sizes.values()),
            [float(targets[source]) for source in sizes],
        ],
        schema=pa.schema(
            {"source": pa.string(), "source_size": pa.int64(), "target": pa.float64()}
        ),
    )
    mixed = join_null_safe(
        inventory.mix(targets), broadcast(spark.createDataFrame(plan)), ["source"]
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(taken_for) as taken",
        "source",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove bytes covered by 400-byte substrings that occur more than once, and summarise each document."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=400
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that also occur in an earlier document, and summarise each document."""
    return remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=13
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_default_vocabulary()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.98, and return their link counts and connected components."""
    clusters = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), cosine=0.98
    )
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and similarity >= 0.8."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantized inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize(col("embedding"), 64)
    )
    index = PivotIndex.build(vectors)
    return index.search(index.entries.filter("vec_id % 20 = 0"), k=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with a fifth of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    scored = train_quality_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page by URL rule, falling back to its path template's share of blocked or thin pages."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, is_thin_content(col("html"))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of PII in each document, and of terms that could reveal it."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*kinds: str) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    sanitised = Sanitiser().sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return sanitised.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in DETECTORS
        ),
        sha2(format_spans(*DETECTORS), 256).alias("base_sha256"),
        format_spans(*DETECTORS, REMOVED, GENERALISED).alias("spans"),
    )


def word_count() -> Column:
    return zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")


def weighted_targets(inventory: CorpusInventory) -> dict[Source, Fraction]:
    """Return per-source targets for a corpus-sized mix, weighted by ``SOURCE_WEIGHTS``."""
    return inventory.targets(
        dict(zip(inventory.source_sizes, cycle(SOURCE_WEIGHTS))),
        sum(inventory.tokens.values()),
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a model on the quality labels in ``data_dir``, excluding the held-out set."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    return train(docs, labels.selectExpr("doc_id", "quality as label"))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
