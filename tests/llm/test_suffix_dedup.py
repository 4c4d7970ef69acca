import hashlib
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from costlane.llm import bwt, queries
from costlane.llm.arrays import to_byte_buffer
from costlane.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    assert_empty,
    documents,
    apply_random_edits,
    generate_text,
    find_marked_spans,
)
from tests.support.compare import assert_rows_equal

OUTPUT_COLUMNS = ["n_bytes", "removed", "kept_bytes"]


def brute_force_dedup(rows, window_size):
    def hash_windows(data):
        return [
            hash(data[start : start + window_size])
            for start in range(len(data) - window_size + 1)
        ]

    encoded = [(text or "").encode() for _, text in rows]
    counts = Counter(
        window_hash for data in encoded for window_hash in hash_windows(data)
    )
    for row, data in zip(rows, encoded):
        removed_mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                removed_mask[start : start + window_size] = b"\x01" * window_size
        yield *row, len(data), find_marked_spans(removed_mask), bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def compute_bwt(strings):
    return bwt.transform(*to_byte_buffer(pa.array(strings, pa.binary())))[0]


SHARDS = st.lists(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 255]), max_size=40).map(bytes),
        min_size=1,
        max_size=4,
    ),
    min_size=1,
    max_size=4,
)


@given(SHARDS)
def test_full_merge_equals_bwt_of_all_strings(shards):
    transforms = [compute_bwt(shard) for shard in shards]
    merged = np.concatenate(transforms)[bwt.merge(transforms, depth=41).interleave]
    assert merged.tolist() == compute_bwt(sum(shards, [])).tolist()


@given(SHARDS, st.integers(1, 30))
def test_merge_finds_common_prefixes(shards, depth):
    suffixes = [
        suffix
        for shard in shards
        for suffix in sorted(s[n:] for s in shard for n in range(len(s) + 1))
    ]
    merged = bwt.merge([compute_bwt(shard) for shard in shards], depth)
    prefixes = [suffixes[row][:depth] for row in merged.interleave]
    assert prefixes == sorted(prefixes)
    assert merged.shares_prefix[1:].tolist() == [
        a == b and len(a) == depth for a, b in pairwise(prefixes)
    ]


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 400)
    repeated_text = generate_text(rng, 100)
    long_text = generate_text(rng, 60_000)
    boundary_text = "".join(rng.choices("abcdefgh", k=799))
    texts = [apply_random_edits(rng, passage, num_edits) for num_edits in range(8)]
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[60_000:70_000],
        f"{repeated_text}|{repeated_text}",
        "ab" * 200,
        "cd" * 201,
        "é" * 201,
    ]
    texts += [
        f"<{boundary_text[:400]}>",
        f"[{boundary_text[:400]}]",
        f"<{boundary_text[400:]}>",
        f"[{boundary_text[400:]}]",
    ]
    texts += [boundary_text[:200], boundary_text[200:400]]
    unrelated_text = generate_text(rng, 120)
    rows = [*enumerate(texts), (None, passage[:700]), (None, generate_text(rng, 120))]
    rows += [(70, unrelated_text), (70, unrelated_text), (70, generate_text(rng, 99))]
    assert_adds_columns(
        remove_repeated_bytes,
        documents(spark, rows),
        OUTPUT_COLUMNS,
        list(brute_force_dedup(rows, 400)),
    )


def test_frequent_passage_is_distributed_across_bins(spark):
    rng = random.Random(3)
    lines = [generate_text(rng, 6), generate_text(rng, 30), "z" * 45]
    rows = [
        (n, f"{generate_text(rng, 9, 30)} {lines[n % 3]} {generate_text(rng, 9, 30)}")
        for n in range(300)
    ]
    expected = list(brute_force_dedup(rows, 40))
    assert_adds_columns(
        lambda df: remove_repeated_bytes(df, 40, bin_bytes=100),
        documents(spark, rows),
        OUTPUT_COLUMNS,
        expected,
    )


def test_finds_duplicates_at_any_batch_offset(spark):
    # Synthetic input: two lines differ only in their first byte and have the passage's two smallest hashes.
    rng = random.Random(405)
    line, suffix, padding = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (133, 132, 2**16 - 400)
    )
    passage = f"|{line}\n{line}{suffix}"
    rows = list(enumerate([passage, padding, passage]))
    single_batch_df = (
        documents(spark, rows).repartition(1).sortWithinPartitions("doc_id")
    )
    assert_adds_columns(
        remove_repeated_bytes,
        single_batch_df,
        OUTPUT_COLUMNS,
        list(brute_force_dedup(rows, 400)),
    )


def test_empty_input(spark):
    assert_empty(remove_repeated_bytes(documents(spark, [])))


def test_query_matches_brute_force(spark, data_dir, duck):
    results = brute_force_dedup(
        duck.sql("SELECT doc_id, text FROM documents").fetchall(), 400
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, _, size, spans, kept_bytes in results
    ]
    assert_rows_equal(queries.suffix_dedup(spark, data_dir), expected)
