import hashlib
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from costlane.llm import bpe, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    assert_empty,
    documents,
    generate_text,
    table,
)
from tests.support.compare import assert_rows_equal

FRAGMENTS = [
    *"aabeht ing.!'1 \n\x1c\x85\xa0ΣİßÉ\u0301",
    "'ll",
    "</w>",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|END",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.TextEncoder(vocabulary)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


def encode_texts(encoder, texts):
    return [
        ids
        for batch in encoder.encode(pa.array(texts, pa.string()))
        for ids in batch.to_pylist()
    ]


def encode_with_reference(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
)
def test_token_ids_match_reference_for_arbitrary_text(encoder, library, texts):
    assert encode_texts(encoder, texts) == encode_with_reference(library, texts)


def test_all_unicode_planes_and_long_runs_match_reference(encoder, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, sys.maxunicode, 101),
    ]
    texts = [f"a{chr(code_point)}B {chr(code_point)}1" for code_point in code_points]
    texts += [
        fragment * count
        for fragment in ("a", "ha", "!", ".", "😂", "zz-")
        for count in range(1, 70)
    ]
    assert encode_texts(encoder, texts) == encode_with_reference(library, texts)


def test_edge_cases_match_reference(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(8), 200_000),
        "unbroken" * 5000,
        "It's<|endoftext|>over",
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    encoded = encode_with_reference(library, [text for _, text in rows])
    expected = [
        (*row, ids, library.decode(ids, skip_special_tokens=False))
        for row, ids in zip(rows, encoded)
    ]
    docs_df = documents(spark, rows)
    output_columns = ["token_ids", "decoded"]
    assert_adds_columns(
        lambda df: bpe.decode(bpe.encode(df, vocabulary), vocabulary),
        docs_df,
        output_columns,
        expected,
    )
    assert_adds_columns(
        lambda df: bpe.round_trip(df, vocabulary), docs_df, output_columns, expected
    )
    assert_empty(bpe.round_trip(documents(spark, []), vocabulary))


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    df = table(
        spark,
        [[None], [[]], [[0, None, -1, 10**6, 49407]]],
        token_ids=pa.list_(pa.int32()),
    )
    assert_rows_equal(
        bpe.decode(df, vocabulary).select("decoded"), [[""], [""], ["! <|endoftext|>"]]
    )


def test_rejects_tokenizer_without_end_of_word_suffix():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_query_matches_reference(spark, data_dir, duck, library):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(*duck.sql("SELECT doc_id, text FROM documents").fetchall())
    expected = [
        (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(doc_ids, encode_with_reference(library, texts))
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, data_dir), expected)
