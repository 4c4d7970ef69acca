import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from costlane.llm.frames import read_table, materialise
from costlane.llm.queries import load_default_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_empty,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support.compare import collect_tuples

CLEAN = range(200)
JUNK = range(200, 300)
COPIES = range(300, 320)
PRIVATE = range(320, 330)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(18)
    texts = [generate_text(rng, 300) for _ in CLEAN]
    # The low-quality documents and email addresses are synthetic.
    texts += [generate_text(rng, 80).replace(" ", "$$$ ") for _ in JUNK]
    texts += [apply_random_edits(rng, texts[n % 7], n % 2) for n in COPIES]
    texts += [
        f"{generate_text(rng, 90)} user{n}@mail.test {generate_text(rng, 90)}"
        for n in PRIVATE
    ]
    return [*texts, *EDGE_CASE_TEXTS, generate_text(rng, 3000)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, texts):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, text, "xx", ["a", "b", None][n % 3], text and len(text) or None)
        for n, text in enumerate(texts)
    ]
    rows += [rows[0], (None, *rows[1][1:])]
    pq.write_table(
        pa.table(list(zip(*rows)), corpus_pipeline.DOCUMENT_COLUMNS),
        path / "documents.parquet",
    )
    labelled_ids = [*CLEAN, *JUNK][::2]
    labels = pa.table(
        {"doc_id": labelled_ids, "quality": [int(n in CLEAN) for n in labelled_ids]}
    )
    pq.write_table(labels, path / "labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def results(spark, folder):
    docs_df = read_table(spark, folder, "documents")
    results = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialise(
            stage(
                spark,
                with_clashing_columns(docs_df, "score", "spans", "token_ids"),
                folder,
            )
        )
        results[name] = collect_tuples(docs_df)
    return results


def test_drops_low_quality_and_duplicate_docs_and_keeps_clean_docs(results):
    filtered_counts, deduped_counts = (
        Counter(row[0] for row in results[name]) for name in ("quality", "near_dedup")
    )
    assert filtered_counts.keys() >= {
        *CLEAN,
        *COPIES,
        *PRIVATE,
    } and filtered_counts.keys().isdisjoint(JUNK)
    assert deduped_counts == Counter(filtered_counts.keys() - {*COPIES, None})


def test_pii_stage_changes_only_personal_data(results, texts):
    assert Counter(row[0] for row in results["pii"]) == Counter(
        row[0] for row in results["near_dedup"]
    )
    for doc_id, text, _, _, n_chars in results["pii"]:
        assert text == (
            texts[doc_id]
            and texts[doc_id].replace(f"user{doc_id}@mail.test", "[EMAIL]")
        )
        assert (n_chars or 0) == len(text or "")


def test_mix_matches_source_weights_and_is_bpe_encoded(results):
    word_counts = Counter()
    for _, text, _, source, _ in results["mix"]:
        word_counts[source] += len(split_words(text))
    assert set(results["mix"]) <= set(results["pii"])
    assert [
        8 * word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ] == pytest.approx([5, 2, 1], abs=0.25)

    tokenizer = Tokenizer.from_str(load_default_vocabulary().definition)
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text, *_ in results["mix"]
    ]
    assert sorted((row[0], row[3]) for row in results["bpe"]) == sorted(expected)


def test_empty_input(spark, folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{folder}/{name}")[:0], tmp_path / name)
    assert_empty(corpus_pipeline.run(spark, str(tmp_path)))
