import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from costlane.llm import queries, queries_sql
from costlane.llm.substring_dedup import remove_repeated_windows
from costlane.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    assert_empty,
    documents,
    apply_random_edits,
    generate_text,
    find_marked_spans,
    split_words,
)
from tests.support.compare import assert_matches_sql


def brute_force_dedup(rows, window_size):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_ngrams(text), doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        removed_mask = [False] * len(words)
        for start, ngram in enumerate(get_ngrams(text)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_mask[start : start + window_size] = [True] * window_size
        yield doc_id, text, len(words), find_marked_spans(removed_mask), " ".join(
            w for w, is_removed in zip(words, removed_mask) if not is_removed
        )


@given(st.lists(st.none() | st.text("ab\x00é \n", max_size=40)))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@pytest.mark.parametrize("window", [1, 13])
def test_edge_cases_match_brute_force(spark, window):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 150_000)
    texts = [
        f"{generate_text(rng, rng.randrange(20))}\n{apply_random_edits(rng, passage, n % 4)}\t {generate_text(rng, 5)}"
        for n in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[-900:],
        "again " * 40,
        " ".join(passage.split()[:12]),
    ]
    unrelated_text = generate_text(rng, 30)
    rows = [
        *enumerate(texts),
        (-5, passage[40:]),
        (None, passage),
        (None, unrelated_text),
        (900, unrelated_text),
        (900, unrelated_text),
        (900, passage),
    ]
    expected = list(brute_force_dedup(rows, window))
    output_columns = ["n_words", "removed", "kept_text"]
    assert_adds_columns(
        lambda df: remove_repeated_windows(df, window),
        documents(spark, rows),
        output_columns,
        expected,
    )


def test_empty_input(spark):
    assert_empty(remove_repeated_windows(documents(spark, [])))


def test_query_matches_reference_sql(spark, data_dir, duck):
    assert_matches_sql(
        queries.substring_dedup(spark, data_dir), duck, queries_sql.SUBSTRING_DEDUP_SQL
    )
