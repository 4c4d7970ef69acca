"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re

from pyspark.sql.functions import col

from costlane.llm import queries
from costlane.llm.pii import Sanitiser, find_entity_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    assert_empty,
    documents,
    generate_text,
)
from tests.support.compare import collect_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"019.. -+@a_(é😀\n", "255", "256", "000000000000"]
FRAGMENTS += ["1.2.3.4", "x@y.z", "4111 1111 1111 1111", "+1 555 0100"]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def find_pii_with_reference(text):
    candidates = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in candidates if is_valid(kind, match[0])
    ]


def span(start, end, kind):
    return {"start": start, "end": end, "kind": kind}


def test_entity_spans_match_reference_for_random_text(spark):
    rng = random.Random(16)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(40)))) for n in range(4000)
    ]
    for text, spans in collect_tuples(
        documents(spark, rows).select("text", find_entity_spans(col("text")))
    ):
        assert sorted(
            (entity["kind"], entity["start"], entity["end"]) for entity in spans
        ) == sorted(find_pii_with_reference(text))
        assert all(
            text[entity["start"] : entity["end"]] == entity["value"] for entity in spans
        )


def test_redacts_edge_cases_and_preserves_clean_rows(spark):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "1" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + "@",
        "1.2.3.256 and 4111 1111 1111 1112",
    ]
    expected = [(n, text, [], text) for n, text in enumerate(clean_texts)]
    expected += [
        (None, "😀 a@b.c\ufeff!", [span(2, 7, "email")], "😀 [EMAIL]\ufeff!")
    ] * 2
    overlapping = [span(0, 14, "phone"), span(1, 14, "card")]
    expected += [
        (
            50,
            "+4222222222222 or 10.0.0.1",
            [*overlapping, span(18, 26, "ip")],
            "[PHONE][CARD] or [IP]",
        ),
        (50, "a@b" + ".c" * 100_000, [span(0, 200_003, "email")], "[EMAIL]"),
        (
            51,
            "é 1.1.1.1 " * 20_000,
            [span(n + 2, n + 9, "ip") for n in range(0, 200_000, 10)],
            "é [IP] " * 20_000,
        ),
    ]
    assert_adds_columns(
        Sanitiser().sanitise,
        documents(spark, [row[:2] for row in expected]),
        ["spans", "sanitised"],
        expected,
    )


def test_redacts_terms_by_disclosure_risk(spark):
    rng = random.Random(17)
    pii_texts = [
        "ask Quillon of Zedbury at q@mail.test",
        "mail Q@mail.test to ask quillon of Zedbury " + "or " * 20 + "Quillon",
        "Hapax ask at other@mail.test",
        "Hapax ask at other@mail.test",
    ]
    clean_texts = [
        "Zedbury is a town",
        *(f"ask of {generate_text(rng, 9)} at" for _ in range(400)),
    ]
    result_df = (
        Sanitiser()
        .sanitise(documents(spark, enumerate(pii_texts + clean_texts)))
        .orderBy("doc_id")
    )
    assert [text for text, in collect_tuples(result_df.select("sanitised"))] == [
        "ask [REMOVED] of Z* at [EMAIL]",
        "mail [EMAIL] to ask [REMOVED] of Z* " + "or " * 20 + "[REMOVED]",
        *["Hapax ask at [EMAIL]"] * 2,
        *clean_texts,
    ]


def test_counts_and_redacts_terms_at_any_distance_from_entity(spark):
    gap = "or " * 20
    expected = {
        "Quillon q@mail.test": "[REMOVED] [EMAIL]",
        "q@mail.test Quillon": "[EMAIL] [REMOVED]",
        f"Quillon {gap}q@mail.test": f"[REMOVED] {gap}[EMAIL]",
        "q@mail.test 10.0.0.1 Quillon": "[EMAIL] [IP] [REMOVED]",
        f"Zedbury {gap}z@mail.test": f"[REMOVED] {gap}[EMAIL]",
        f"z@mail.test {gap}Zedbury {gap}": f"[EMAIL] {gap}[REMOVED] {gap}",
        f"Yarrow10.9.9.9 {gap}": f"[REMOVED][IP] {gap}",
        f"{gap}10.9.9.9Yarrow": f"{gap}[IP][REMOVED]",
    }
    result_df = Sanitiser().sanitise(
        documents(spark, enumerate([*expected, *["or"] * 400]))
    )
    assert dict(collect_tuples(result_df.select("text", "sanitised"))) == {
        **expected,
        "or": "or",
    }


def test_redacted_terms_match_brute_force(spark):
    rng = random.Random(18)
    texts = [generate_text(rng, 10, 3000) for _ in range(900)]
    for _ in range(100):
        person_ids = rng.sample(range(40), rng.randint(1, 3))
        words = [generate_text(rng, 1, 3000) for _ in range(60)] + [
            f"name{n}" for n in person_ids if rng.random() < 0.8
        ]
        words += [
            f"p{n}@{host}.test"
            for n in person_ids
            for host in ("home", "work")[: 1 + n % 2]
        ]
        texts += [" ".join(rng.sample(words, len(words)))] * rng.randint(1, 2)
    inverted_index = {}
    for doc_id, text in enumerate(texts):
        for word in text.split():
            inverted_index.setdefault(word, set()).add(doc_id)

    def compute_disclosure_risk(entity, term):
        shared_docs = inverted_index[entity] & inverted_index[term]
        inverse_doc_freq = len(texts) / len(inverted_index[entity])
        has_min_support = len({texts[doc_id] for doc_id in shared_docs}) >= 2
        return (
            math.log(
                len(shared_docs) / len(inverted_index[term]) * inverse_doc_freq,
                inverse_doc_freq,
            )
            if has_min_support
            else 0
        )

    def redact_word(word, text):
        max_risk = max(
            (
                compute_disclosure_risk(token, word)
                for token in text.split()
                if "@" in token
            ),
            default=0,
        )
        return (
            "[EMAIL]"
            if "@" in word
            else (
                "[REMOVED]"
                if max_risk >= 1
                else f"{word[0]}*" if max_risk >= 0.9 else word
            )
        )

    expected = [
        " ".join(redact_word(word, text) for word in text.split()) for text in texts
    ]
    assert all(marker in "".join(expected) for marker in ("[REMOVED]", "*"))
    result_df = (
        Sanitiser().sanitise(documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    assert [text for text, in collect_tuples(result_df.select("sanitised"))] == expected


def test_empty_input(spark):
    assert_empty(Sanitiser().sanitise(documents(spark, [])))


def test_query_includes_all_reference_matches(spark, data_dir, duck):
    texts = dict(duck.sql("SELECT doc_id, text FROM documents").fetchall())
    results = collect_tuples(queries.personal_data(spark, data_dir))
    assert sorted(row[0] for row in results) == sorted(texts)
    for doc_id, *counts, digest, spans in results:
        expected = find_pii_with_reference(texts[doc_id])
        serialized = ",".join(":".join(map(str, entity)) for entity in expected)
        assert counts == [
            sum(entity[0] == kind for entity in expected) for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and spans.startswith(serialized)
