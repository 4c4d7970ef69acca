"""Redact PII and the terms that could re-identify it (based on Sanchez and Batet, 2016).

Regular expressions detect the protected entities: email addresses, IP addresses, card numbers and phone numbers. An
entity in ``n`` of ``N`` documents has information content ``log(N / n)``. The amount a term discloses is its pointwise
mutual information (PMI) with the entity, estimated from their co-occurrence count and the term's document frequency.
Terms that reach a disclosure threshold are generalised or removed in every document containing the entity.

Uses only built-in Spark SQL functions. Documents without entities are counted, but never shuffled or modified.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    bit_or,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    forall,
    format_string,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from costlane.llm.frames import with_lookup_columns, document_key, materialise
from costlane.llm.spans import gaps, find_match_spans, replace_spans
from costlane.operators.groups import aggregate_by_key

REMOVED, GENERALISED = "removed", "generalised"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPANS_TYPE = "array<struct<start: long, end: long, kind: string>>"


class Detector(NamedTuple):
    """Detection rule for one entity type. ``needs`` is a cheap prefilter regex that every valid match contains."""

    needs: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    luhn_sum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), apply_luhn_weight),
        lit(0),
        lambda acc, x: acc + x,
    )
    return length(_extract_digits(value)).between(13, 19) & (luhn_sum % 10 == 0)


# The patterns avoid backtracking and never start mid-run, so long character runs take linear time and constant stack.
DETECTORS = {
    "email": Detector(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": Detector(
        r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_valid_ipv4
    ),
    "card": Detector(
        r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number
    ),
    "phone": Detector(
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}


def find_entity_spans(text: Column) -> Column:
    """Return ``start``, ``end``, ``kind`` and ``value`` for each valid entity match, sorted by start.

    Null text yields an empty array.
    """

    def detect_spans(kind: str, detector: Detector) -> Column:
        def label_match(match: Column) -> Column:
            fields = {
                "start": match["start"],
                "end": match["end"],
                "kind": lit(kind),
                "value": match["value"],
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        valid_matches = F.filter(
            find_match_spans(text, detector.pattern),
            lambda match: detector.is_valid(match["value"]),
        )
        return when(
            text.rlike(detector.needs), transform(valid_matches, label_match)
        ).otherwise(array())

    spans = sort_array(
        concat(*(detect_spans(kind, detector) for kind, detector in DETECTORS.items()))
    )
    return when(text.rlike("[0-9@]"), spans).otherwise(array())


@dataclass(frozen=True)
class Sanitiser:
    """Redacts PII entities and the terms that disclose them, using configurable thresholds.

    Attributes:
        fewest_texts: the minimum number of distinct texts in which a term and an entity must co-occur, at any distance.
            A single co-occurrence is not sufficient evidence, even if the text is duplicated.
        generalise_from, remove_from: the disclosure thresholds at which a term is masked to its first character or
            removed, as fractions of the entity's information content. A term that never occurs without the entity
            scores 1.
    """

    fewest_texts: int = 2
    generalise_from: float = 0.9
    remove_from: float = 1.0

    def sanitise(self, docs_df: DataFrame) -> DataFrame:
        """Add the ``sanitised`` text and the redacted ``spans`` (``start``, ``end``, ``kind``), sorted by start.

        Entities are replaced with placeholders such as ``[EMAIL]``. Spans of different kinds may overlap. Null text
        has no spans and stays null. Ids do not affect the result, and duplicate rows count as separate documents.
        """
        annotated_df = docs_df.withColumns(
            {"spans": find_entity_spans(col("text")), "sanitised": col("text")}
        )
        pii_df = materialise(annotated_df.filter("size(spans) > 0"))
        parsed_df = materialise(_extract_entities_and_terms(pii_df))
        passages_df = parsed_df.select("key", inline("passages"))
        cooccurrences_df = materialise(self._meetings(docs_df, parsed_df))
        disclosures_df = cooccurrences_df.join(
            self._disclosures(cooccurrences_df), ["entity", "term"]
        )
        redaction_kind = when(
            F.max("disclosure") >= self.remove_from, REMOVED
        ).otherwise(GENERALISED)
        risky_terms_df = materialise(
            aggregate_by_key(disclosures_df, ["key", "term"], kind=redaction_kind)
        )

        def merge_spans(lookup_row: Column) -> dict[str, Column]:
            return {
                "spans": sort_array(
                    concat("spans", coalesce(lookup_row["spans"], array()))
                )
            }

        redacted_df = with_lookup_columns(
            pii_df,
            document_key(),
            _find_risky_term_spans(passages_df, risky_terms_df),
            merge_spans,
        ).withColumns(
            {
                "spans": transform("spans", lambda span: span.dropFields("value")),
                "sanitised": replace_spans(col("text"), col("spans"), _redaction_text),
            }
        )
        return redacted_df.union(
            annotated_df.filter("size(spans) = 0").withColumn(
                "spans", array().cast(_SPANS_TYPE)
            )
        )

    def _mentions(self, parsed_df: DataFrame) -> DataFrame:
        """Return distinct document/``entity`` pairs, with the entity's document frequency as ``with_entity``.

        Only entities in at least ``fewest_texts`` distinct texts are included. Entities that occur in exactly the same
        documents are disclosed by the same terms, so they are deduplicated by a hash of those documents. A long address
        list that appears twice therefore costs no more than a single address.
        """
        mentions_df = parsed_df.select(
            "key", "copies", explode("entities").alias("entity")
        )
        aggregations = {
            "with_entity": F.sum("copies"),
            "texts": count_distinct("key.text_hash"),
        }
        entity_stats_df = aggregate_by_key(
            mentions_df, ["entity"], holders=bit_xor(xxhash64("key")), **aggregations
        )
        recurring_df = mentions_df.join(
            entity_stats_df.filter(col("texts") >= self.fewest_texts), "entity"
        )
        return recurring_df.select(
            "key", "copies", col("holders").alias("entity"), "with_entity"
        ).distinct()

    def _meetings(self, docs_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
        """Return ``entity``/``term`` co-occurrences per distinct document, for terms rare enough to risk disclosure."""
        mentions_df = materialise(self._mentions(parsed_df)).withColumn(
            "rarity", lit(docs_df.count()) / col("with_entity")
        )
        terms_df = parsed_df.join(mentions_df, "key", "semi").select(
            "key", explode(concat("terms", "stubs")).alias("term")
        )
        term_counts_df = terms_df.join(
            _document_frequencies(docs_df, parsed_df).filter(
                col("with_term") >= self.fewest_texts
            ),
            "term",
        )
        # A more frequent term cannot reach the disclosure threshold, even if it is in all of the entity's documents.
        max_doc_frequency = col("with_entity") * F.pow(
            "rarity", 1 - self.generalise_from
        )
        return mentions_df.join(term_counts_df, "key").filter(
            col("with_term") <= ceil(max_doc_frequency)
        )

    def _disclosures(self, cooccurrences_df: DataFrame) -> DataFrame:
        """Return the ``entity``/``term`` pairs whose ``disclosure`` score is at least ``generalise_from``.

        The score is the pair's PMI divided by the entity's information content.
        """
        aggregations = {
            "both": F.sum("copies"),
            "texts": count_distinct("key.text_hash"),
        }
        pairs_df = aggregate_by_key(
            cooccurrences_df, ["entity", "term", "rarity", "with_term"], **aggregations
        )
        disclosure = try_divide(
            log(col("both") / col("with_term") * col("rarity")), log("rarity")
        )
        frequent_pairs_df = pairs_df.filter(col("texts") >= self.fewest_texts)
        scored_df = frequent_pairs_df.select(
            "entity", "term", disclosure.alias("disclosure")
        )
        return scored_df.filter(col("disclosure") >= self.generalise_from)


def _hash_term(spelling: Column) -> Column:
    return xxhash64(lower(spelling))


def _extract_term_hashes(text: Column | str) -> Column:
    return array_distinct(
        transform(regexp_extract_all(text, lit(_TERM_PATTERN), 0), _hash_term)
    )


def _extract_entities_and_terms(pii_df: DataFrame) -> DataFrame:
    """Return each distinct document's ``copies``, ``entities``, ``terms`` and the ``passages`` between its entities.

    ``stubs`` holds the additional terms (word fragments) left when an entity starts or ends mid-word.
    """
    distinct_df = pii_df.groupBy(document_key().alias("key"), "text", "spans").agg(
        count("*").alias("copies")
    )
    entities = transform(
        "spans", lambda span: concat_ws(":", span["kind"], lower(span["value"]))
    )
    passages = gaps(col("text"), col("spans"))
    columns = {
        "entities": array_distinct(entities),
        "terms": _extract_term_hashes("text"),
        "passages": passages,
    }
    fragments = array_except(
        _extract_term_hashes(array_join("passages.value", " ")), "terms"
    )
    return (
        distinct_df.withColumns(columns)
        .withColumn("stubs", fragments)
        .drop("text", "spans")
    )


def _document_frequencies(docs_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return the document frequency of each ``term`` as ``with_term``."""
    terms_df = docs_df.select(
        explode(_extract_term_hashes("text")).alias("term"), lit(1).alias("copies")
    )
    fragments_df = parsed_df.select(explode("stubs").alias("term"), "copies")
    return aggregate_by_key(
        terms_df.union(fragments_df), ["term"], with_term=F.sum("copies")
    )


def _find_risky_term_spans(
    passages_df: DataFrame, risky_terms_df: DataFrame
) -> DataFrame:
    """Return the ``spans`` of all risky term occurrences for each document ``key`` that has any."""

    # A 64-bit Bloom filter with one bit per risky term discards most other terms before they are exploded into rows.
    def to_bitmask(term: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), pmod(term, 64).cast("int")
        )

    def may_be_risky(match: Column) -> Column:
        return to_bitmask(_hash_term(match["value"])).bitwiseAND(col("bits")) != 0

    affected_df = passages_df.join(
        aggregate_by_key(risky_terms_df, ["key"], bits=bit_or(to_bitmask(col("term")))),
        "key",
    )
    candidates = F.filter(find_match_spans(col("value"), _TERM_PATTERN), may_be_risky)
    terms_df = affected_df.select(
        "key", col("start").alias("origin"), inline(candidates)
    )
    matched_df = terms_df.withColumn("term", _hash_term(col("value"))).join(
        risky_terms_df, ["key", "term"]
    )
    span = expr("struct(origin + start as start, origin + end as end, kind, value)")
    return aggregate_by_key(matched_df, ["key"], spans=collect_list(span))


def _redaction_text(span: Column) -> Column:
    masked = concat(left(span["value"], lit(1)), lit("*"))
    placeholder = format_string("[%S]", span["kind"])
    return when(span["kind"] == GENERALISED, masked).otherwise(placeholder)
