import random
from itertools import combinations, pairwise

import pyarrow as pa

from costlane.llm import queries
from costlane.llm.components import find_star_components
from costlane.llm.minhash import MinHash, drop_near_duplicates, cluster_near_duplicates
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    assert_empty,
    documents,
    apply_random_edits,
    min_component_ids,
    generate_text,
    split_words,
)
from tests.support.compare import assert_rows_equal

OUTPUT_COLUMNS = ["n_shingles", "component_id", "kept"]


def brute_force_dedup(rows, shingle_size):
    def get_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return {
            b" ".join(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def is_near_duplicate(left, right):
        passes_size_filter = left and 5 * min(len(left), len(right)) >= 4 * max(
            len(left), len(right)
        )
        return passes_size_filter and 180 * len(left & right) >= 80 * (
            len(left) + len(right)
        )

    shingle_sets = [get_shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    clustered_rows = zip(
        rows, shingle_sets, min_component_ids([doc_id for doc_id, _ in rows], edges)
    )
    return [
        (*row, len(shingles), min_id, min_id is not None and min_id == row[0])
        for row, shingles, min_id in clustered_rows
    ]


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(4)
    base = generate_text(rng, 200)
    long_text = generate_text(rng, 120_000)
    chain = [generate_text(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    rng.shuffle(chain)
    # The first two share exactly 8 of 10 shingles, and the next two 7 of 9.
    borderline = [
        "a b c d e f g h i j",
        "b c d e f g h i j k",
        "l m n o p q r s t",
        "m n o p q r s t u",
    ]
    texts = [
        *chain,
        *borderline,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    rows = [
        *enumerate(texts),
        (None, base),
        (None, generate_text(rng, 9)),
        (80, base),
        (80, base),
        (80, chain[3]),
        (81, base),
    ]
    expected = brute_force_dedup(rows, 2)
    minhash = MinHash(shingle_words=2)
    assert_adds_columns(
        lambda df: cluster_near_duplicates(df, minhash),
        documents(spark, rows),
        OUTPUT_COLUMNS,
        expected,
    )


def test_large_groups_near_similarity_threshold_match_brute_force(spark):
    rng = random.Random(5)
    base_texts = [generate_text(rng, 200)]
    base_texts += [apply_random_edits(rng, base_texts[0], 6) for _ in range(3)]
    rows = [
        (n, apply_random_edits(rng, rng.choice(base_texts), rng.randrange(1, 6)))
        for n in range(160)
    ]
    expected = brute_force_dedup(rows, 5)
    minhash = MinHash(block_rows=20)
    assert 4 < sum(row[-1] for row in expected) < 120
    assert_adds_columns(
        lambda df: cluster_near_duplicates(df, minhash),
        documents(spark, rows),
        OUTPUT_COLUMNS,
        expected,
    )


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(6)
    text = generate_text(rng, 300)
    other_text = generate_text(rng, 300)
    rows = [
        (3, text),
        (3, text),
        (4, apply_random_edits(rng, text, 1)),
        (5, other_text),
        (6, None),
        (7, None),
        (None, other_text),
    ]
    deduped_df = drop_near_duplicates(
        corpora.with_clashing_columns(documents(spark, rows))
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "_key"),
        [(*row, "my _key") for row in (rows[0], *rows[3:6])],
    )


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(7).sample(range(100, 300), 200)
    edges = [
        *pairwise(path),
        *((50, leaf) for leaf in range(1, 90)),
        (path[0], path[1]),
    ]
    components_df = find_star_components(
        corpora.table(spark, edges, one=pa.int64(), other=pa.int64())
    )
    assert_rows_equal(
        components_df,
        [*((node, 100) for node in path), *((node, 1) for node in range(1, 90))],
    )


def test_empty_input(spark):
    assert_empty(cluster_near_duplicates(documents(spark, [])))


def test_query_matches_brute_force(spark, data_dir, duck):
    expected = brute_force_dedup(
        duck.sql("SELECT doc_id, text FROM documents").fetchall(), 2
    )
    assert_rows_equal(
        queries.minhash_dedup(spark, data_dir),
        [(doc_id, *rest) for doc_id, _, *rest in expected],
    )
