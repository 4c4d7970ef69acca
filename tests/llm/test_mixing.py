import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from costlane.llm import queries
from costlane.llm.flow import solve_min_cost_flow
from costlane.llm.mixing import CorpusInventory, explode_samples
from tests.llm.corpora import assert_empty, table, with_clashing_columns, split_words
from tests.support.compare import collect_tuples

SOURCES = "abcd"
SUBSETS = [
    subset for size in range(len(SOURCES) + 1) for subset in combinations(SOURCES, size)
]


def build_inventory(spark, rows, partitions=3, seed=0):
    docs_df = table(
        spark, rows, doc_id=pa.int64(), sources=pa.list_(pa.string()), tokens=pa.int64()
    )
    docs_df = with_clashing_columns(
        docs_df.repartition(partitions), "taken_for", "pattern", "stripe"
    )
    return CorpusInventory.take(docs_df, col("sources"), col("tokens"), seed)


def count_sampled_docs(inventory, targets):
    return Counter(
        collect_tuples(
            explode_samples(inventory.mix(targets)).select(
                "doc_id", "tokens", "taken_for"
            )
        )
    )


@given(
    st.dictionaries(st.sampled_from(SUBSETS), st.integers(0, 9)),
    st.fixed_dictionaries(dict.fromkeys(SOURCES, st.integers(0, 40))),
)
def test_flow_equals_min_cut_for_each_epoch_count(tokens, quotas):
    def compute_min_cut(epochs):
        return min(
            sum(quotas[source] for source in saturated)
            + epochs * sum(n for p, n in tokens.items() if set(p) - set(saturated))
            for saturated in SUBSETS
        )

    flow = solve_min_cost_flow(tokens, quotas, 3)
    used = Counter()
    allocated = Counter()
    for (pattern, source), amount in flow.items():
        assert amount > 0 and source in pattern
        used[pattern] += amount
        allocated[source] += amount
    assert allocated <= Counter(quotas) and all(
        used[pattern] <= 3 * tokens[pattern] for pattern in used
    )
    for epochs in (1, 2, 3):
        assert sum(
            min(amount, epochs * tokens[pattern]) for pattern, amount in used.items()
        ) == compute_min_cut(epochs)


def test_overlapping_sources_meet_targets_without_duplicates(spark):
    rng = random.Random(13)
    rows = [
        (
            n,
            [["web"], ["web", "books"], ["books", "web", "web"]][n % 3],
            rng.randint(1, 20),
        )
        for n in range(3000)
    ]
    inventory = build_inventory(spark, rows)
    targets = {
        "web": inventory.tokens["web",],
        "books": inventory.tokens["books", "web"] - 5000,
    }
    sample_counts = count_sampled_docs(inventory, targets)
    allocated = Counter()
    for _, tokens, source in sample_counts.elements():
        allocated[source] += tokens
    assert all(
        abs(allocated[source] - target) <= 40 for source, target in targets.items()
    )
    assert len({doc_id for doc_id, _, _ in sample_counts}) == sample_counts.total()
    assert (
        count_sampled_docs(build_inventory(spark, rows[::-1], partitions=5), targets)
        == sample_counts
    )
    assert (
        count_sampled_docs(build_inventory(spark, rows, seed=1), targets)
        != sample_counts
    )


def test_edge_cases_and_capped_targets(spark):
    ineligible_rows = [
        (1, None, 9),
        (2, [], 9),
        (3, ["a"], None),
        (4, ["a"], -3),
        (5, ["hollow"], 0),
        (6, ["unweighted"], 9),
    ]
    rows = [
        *ineligible_rows,
        (7, ["a"], 10),
        (7, ["a"], 10),
        (None, [None], 100),
        (8, ["b"], 50),
    ]
    inventory = build_inventory(spark, rows)
    targets = inventory.targets(
        {"a": 50, "b": 1, None: 2, "hollow": 9, "absent": 9}, budget=360
    )
    assert targets == {
        "a": 60,
        "b": 100,
        "hollow": 0,
        "unweighted": 0,
        None: Fraction(200),
    }
    assert count_sampled_docs(inventory, targets) == {
        (7, 10, "a"): 6,
        (8, 50, "b"): 2,
        (None, 100, None): 2,
    }
    assert collect_tuples(
        inventory.mix(targets).groupBy("pattern", "_ring").count()
    ) == [("my pattern", "my _ring", len(rows))]


def test_empty_input(spark):
    inventory = build_inventory(spark, [])
    assert_empty(inventory.mix(inventory.targets({"a": 1}, 100)))


def test_query_meets_targets_within_tolerance(spark, data_dir, duck):
    mix = queries.mix_sources(spark, data_dir).toArrow()
    sizes = [
        (doc_id, len(split_words(text)))
        for doc_id, text in duck.sql("SELECT doc_id, text FROM documents").fetchall()
    ]
    assert sorted(collect_tuples(mix.select(["doc_id", "size"]))) == sorted(sizes)
    duck.register("mix", mix)
    source_stats = duck.sql(
        """SELECT target, source_size = sum(size), abs(sum(taken) - target) <= max(size), bool_and(taken <= 3 * size),
            target / [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1], target < 3 * source_size
        FROM mix GROUP BY source, source_size, target"""
    ).fetchall()
    assert all(all(row[1:4]) for row in source_stats)
    assert sum(row[0] for row in source_stats) == pytest.approx(
        sum(size for _, size in sizes)
    )
    assert (
        len(
            {
                round(target_per_weight, 6)
                for *_, target_per_weight, is_below_cap in source_stats
                if is_below_cap
            }
        )
        == 1
    )
