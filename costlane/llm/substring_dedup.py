"""Remove passages duplicated from an earlier document, using Rabin-Karp hashes of all word windows.

A corpus has about as many windows as words, so one row per window would be several times its size. Each task instead
deduplicates its windows locally, which also limits skew from very frequent ones, and shuffles the rest as packed rows,
one per hash bucket. Spark groups these rows by bucket, where the same deduplication finds each window's first document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, octet_length

from costlane.llm import arrays
from costlane.llm.frames import with_lookup_columns, with_derived_columns, materialise
from costlane.llm.words import Words
from costlane.operators.groups import aggregate_by_key

# One hash fingerprints a window and an independent one selects its bucket. The bucket count grows with the corpus,
# so the collision probability per window stays near 2**-44 at any size.
_FINGERPRINT_BASE = 0x9E3779B97F4A7C15
_BUCKET_BASE = 0xD6E8FEB86659FD93

_TEXT_BYTES_PER_BUCKET = 6 * 2**20
_PACKED_WINDOWS_SCHEMA = "bucket long, hashes binary, doc_ids binary"


def remove_repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also appears in a document with a smaller id.

    Adds ``n_words``, the maximal ``removed`` intervals of word positions (end exclusive), and ``kept_text``, the
    remaining words joined by single spaces. Windows are matched on the original input and never span documents.

    A null text has no words, and a text shorter than a window keeps all its words. Rows with the same id are not
    deduplicated against each other, so duplicate rows get identical results. Rows with a null id are excluded from
    matching: they keep all their words and cause no removals from other rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")

    @arrow_udf(f"n_words long, removed {arrays.SPANS_TYPE}, kept_text string")
    def remove_windows_udf(texts: pa.Array, duplicate_hashes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_windows(texts[chunk], duplicate_hashes[chunk], window)
                for chunk in arrays.iter_batch_slices(texts)
            ]
        )

    def build_removal_columns(duplicates: Column) -> dict[str, Column]:
        return {"removed": remove_windows_udf("text", duplicates["hashes"])}

    duplicates_by_doc = aggregate_by_key(
        _find_duplicate_windows(docs, window), ["key"], hashes=collect_set("hash")
    )
    results = with_lookup_columns(
        docs, col("doc_id"), duplicates_by_doc, build_removal_columns
    )
    return with_derived_columns(
        results,
        col("removed"),
        lambda result: {
            field: result[field] for field in ("n_words", "removed", "kept_text")
        },
    )


def _find_duplicate_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the document id (``key``) and ``hash`` of every window that also appears in an earlier document."""
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET), 4 * num_partitions
    )

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_batch_slices(
                batch["text"], _TEXT_BYTES_PER_BUCKET
            ):
                if packs := list(
                    _pack_windows_by_bucket(batch[chunk], window, num_buckets)
                ):
                    yield pa.RecordBatch.from_pylist(packs)

    by_bucket = texts.mapInArrow(pack_windows, _PACKED_WINDOWS_SCHEMA).groupBy("bucket")
    return materialise(
        by_bucket.applyInArrow(_find_bucket_duplicates, "key long, hash long")
    )


def _hash_windows(words: Words, window: int, *bases: int) -> tuple[np.ndarray, ...]:
    """Return each window's text index and starting word index, followed by its rolling hash for each base."""
    window_counts = np.maximum(words.counts - window + 1, 0)
    starts = arrays.concat_ranges(words.bounds[:-1], window_counts)
    word_hashes = words.hashes()
    hashes = (
        arrays.rolling_hashes(word_hashes, starts, starts + window, base)
        for base in bases
    )
    return (
        arrays.offsets_to_parent_indices(arrays.lengths_to_offsets(window_counts)),
        starts,
        *hashes,
    )


def _find_first_and_duplicates(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one index and the smallest document id per distinct hash, plus all indices in later documents."""
    order = np.argsort(hashes)
    run_starts = np.flatnonzero(arrays.run_start_mask(hashes[order]))
    doc_ids = doc_ids[order]
    run_lengths = np.diff(run_starts, append=len(order))
    first_doc_ids = np.minimum.reduceat(doc_ids, run_starts)
    return (
        order[run_starts],
        first_doc_ids,
        order[doc_ids > np.repeat(first_doc_ids, run_lengths)],
    )


def _pack_windows_by_bucket(
    batch: pa.RecordBatch, window: int, num_buckets: int
) -> Iterator[dict]:
    """Pack the batch's distinct windows into one row per bucket. Duplicates found locally go to negative buckets."""
    doc_ids, doc_ranks = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
    column_chunks = []
    for chunk in arrays.iter_batch_slices(batch["text"]):
        text_indices, _, fingerprints, bucket_hashes = _hash_windows(
            Words(batch["text"][chunk]), window, _FINGERPRINT_BASE, _BUCKET_BASE
        )
        column_chunks.append(
            (
                doc_ranks[chunk][text_indices].astype(np.int32),
                fingerprints,
                ((bucket_hashes >> 32) % num_buckets).astype(np.int32),
            )
        )
    ranks, hashes, bucket_ids = map(np.concatenate, zip(*column_chunks))
    distinct_indices, first_ranks, duplicate_indices = _find_first_and_duplicates(
        hashes, ranks
    )

    bucket_ids = np.concatenate(
        [
            bucket_ids[distinct_indices],
            -1 - doc_ids[ranks[duplicate_indices]] % num_buckets,
        ],
        dtype=np.int64,
    )
    ranks = np.concatenate([first_ranks, ranks[duplicate_indices]])
    order = np.argsort(bucket_ids << 32 | ranks)
    hashes = hashes[np.concatenate([distinct_indices, duplicate_indices])[order]]
    bucket_ids = bucket_ids[order]
    window_doc_ids = doc_ids[ranks[order]]
    bucket_starts = np.flatnonzero(arrays.run_start_mask(bucket_ids)).tolist()
    for start, end in zip(bucket_starts, [*bucket_starts[1:], len(bucket_ids)]):
        compressed_deltas = pa.compress(
            np.diff(window_doc_ids[start:end], prepend=0), "zstd", asbytes=True
        )
        yield {
            "bucket": int(bucket_ids[start]),
            "hashes": hashes[start:end].tobytes(),
            "doc_ids": compressed_deltas,
        }


def _find_bucket_duplicates(packs: pa.Table) -> pa.Table:
    packed_hashes = packs["hashes"].to_pylist()
    packed_ids = packs["doc_ids"].to_pylist()
    delta_buffers = (
        pa.decompress(ids, len(hashes), "zstd")
        for ids, hashes in zip(packed_ids, packed_hashes)
    )
    doc_ids = np.concatenate(
        [np.cumsum(np.frombuffer(buffer, np.int64)) for buffer in delta_buffers]
    )
    hashes = np.frombuffer(b"".join(packed_hashes), np.int64)
    duplicate_indices = (
        np.sort(_find_first_and_duplicates(hashes, doc_ids)[2])
        if packs["bucket"][0].as_py() >= 0
        else slice(None)
    )
    return pa.table(
        {"key": doc_ids[duplicate_indices], "hash": hashes[duplicate_indices]}
    )


def _remove_windows(
    texts: pa.Array, duplicate_hashes: pa.ListArray, window: int
) -> pa.StructArray:
    """Merge each text's windows that match its ``duplicate_hashes`` into intervals and remove those words."""
    words = Words(texts)
    text_indices, starts, hashes = _hash_windows(words, window, _FINGERPRINT_BASE)
    flat_duplicates, offsets = arrays.flatten_lists(duplicate_hashes)
    text_salts = arrays.mix64(np.arange(len(texts)))
    salted_duplicates = np.sort(
        flat_duplicates.to_numpy().view(np.uint64)
        + text_salts[arrays.offsets_to_parent_indices(offsets)]
    )
    candidate_indices = np.flatnonzero(np.diff(offsets)[text_indices])
    salted_candidates = (
        hashes[candidate_indices] + text_salts[text_indices[candidate_indices]]
    )
    starts = starts[
        candidate_indices[
            salted_duplicates.take(
                np.searchsorted(salted_duplicates, salted_candidates), mode="clip"
            )
            == salted_candidates
        ]
    ]
    removed_mask = arrays.interval_mask(starts, starts + window, len(words.starts))
    return arrays.to_struct_array(
        n_words=words.counts,
        removed=arrays.mask_to_spans(removed_mask, words.bounds),
        kept_text=words.joined(~removed_mask),
    )
