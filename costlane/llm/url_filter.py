"""Classify URLs with allow and block rules, falling back to path templates learned from labelled pages.

Each host's path tree is generalised one level at a time. Variable segments become wildcards, and siblings with
statistically indistinguishable labels are merged so that their subtrees pool their counts. Every step is an aggregation
or join over distinct paths; a host's data is never collected into a single task.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from costlane.llm.frames import with_lookup_columns, materialise
from costlane.operators.groups import aggregate_by_key, union_all

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Patterns for the variable parts of a segment and their placeholders, applied in order: long hex ids, then numbers.
_PATH_PLACEHOLDERS = {r"(?i)\b[0-9a-f][0-9a-f-]{15,}+\b": "{id}", r"[0-9]+": "{n}"}


class UrlRule(NamedTuple):
    """An allow or block rule that matches a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTree:
    """Generalises URL paths into templates and scores them.

    Attributes:
        depth: number of levels always expanded in a template. Deeper levels are expanded only where paths differ and
            some are labelled; any other suffix collapses to ``**``. Does not affect shares or verdicts.
        rare_pages, rare_siblings: branches with fewer than ``rare_pages`` pages become ``*`` if their parent has at
            least ``rare_siblings`` such branches.
        alike_within: labelled siblings with the same majority label are merged if their share of bad pages is within
            this many standard errors of their pooled share.
        prior_share, prior_pages: smoothing prior; adds ``prior_pages`` pseudo-counts with a bad share of ``prior_share``.
        reject_from: a template is rejected if its smoothed share of bad pages is at or above this threshold.
    """

    depth: int = 6
    rare_pages: int = 3
    rare_siblings: int = 8
    alike_within: float = 2.0
    prior_share: float = 0.1
    prior_pages: float = 2.0
    reject_from: float = 0.8

    def learn(self, pages: DataFrame, is_bad: Column) -> DataFrame:
        """Return the ``template`` and its ``bad_share`` per ``key``. Requires ``host`` and ``path`` columns."""
        keyed = pages.select(
            self.key().alias("key"), is_bad.cast("boolean").cast("long").alias("is_bad")
        )
        counts = {
            "pages": count("*"),
            "labelled": count("is_bad"),
            "bad": zeroifnull(F.sum("is_bad")),
        }
        root_cols = {"template": col("key.host"), "tail": col("key.segments")}
        paths = self._grown(
            materialise(
                aggregate_by_key(keyed, ["key"], **counts).withColumns(root_cols)
            )
        )
        smoothed_share = (F.sum("bad") + self.prior_share * self.prior_pages) / (
            F.sum("labelled") + self.prior_pages
        )
        scored = paths.join(
            aggregate_by_key(paths, ["template"], bad_share=smoothed_share), "template"
        )
        return scored.select("key", "template", "bad_share")

    def key(self) -> Column:
        """Build a page's join key from its host and path segments, replacing ids and numbers with placeholders."""
        path = col("path")
        for pattern, placeholder in _PATH_PLACEHOLDERS.items():
            path = regexp_replace(path, pattern, placeholder)
        return struct("host", array_remove(split(path, "/"), "").alias("segments"))

    def _grown(self, paths: DataFrame) -> DataFrame:
        """Extend each path's ``template`` until its ``tail`` is empty. Each iteration processes only unfinished paths."""
        finished = []
        for level in itertools.count():
            if paths.filter("size(tail) > 0").isEmpty():
                return union_all([*finished, paths])
            if level >= self.depth:
                paths = materialise(_skip_common_prefix(paths))
            finished.append(paths.filter("size(tail) = 0"))
            pending = paths.filter("size(tail) > 0").withColumn(
                "segment", get("tail", 0)
            )
            named = pending.join(self._branch_names(pending), ["template", "segment"])
            updates = {
                "template": concat_ws("/", "template", "name"),
                "tail": F.slice("tail", 2, size("tail")),
            }
            paths = materialise(named.withColumns(updates).select(paths.columns))

    def _branch_names(self, paths: DataFrame) -> DataFrame:
        """Map each ``template`` and next ``segment`` to a node ``name``: a wildcard, a merged group or the segment itself."""
        sums = {name: F.sum(name) for name in ("pages", "labelled", "bad")}
        branches = aggregate_by_key(paths, ["template", "segment"], **sums)
        is_rare = col("pages") < self.rare_pages
        kind = (
            when(is_rare & (col("rare") >= self.rare_siblings), "variable")
            .when(col("labelled") == 0, "unlabelled")
            .when(2 * col("bad") > col("labelled"), "leans bad")
            .otherwise("leans good")
        )
        branches = branches.join(
            aggregate_by_key(branches, ["template"], rare=count_if(is_rare)), "template"
        )
        branches = materialise(branches.withColumn("kind", kind))

        share = try_divide(F.sum("bad"), F.sum("labelled"))
        pooled_stats = aggregate_by_key(
            branches,
            ["template", "kind"],
            share=share,
            first=F.min("segment"),
            size=count("*"),
        )
        expected_bad = col("labelled") * col("share")
        is_similar = F.abs(col("bad") - expected_bad) <= self.alike_within * sqrt(
            expected_bad * (1 - col("share"))
        )
        name = (
            when(col("kind") == "variable", "*")
            .when(is_similar & (col("size") > 1), format_string("(%s|...)", "first"))
            .otherwise(col("segment"))
        )
        return branches.join(pooled_stats, ["template", "kind"]).select(
            "template", "segment", name.alias("name")
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column | None = None,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, the template's ``bad_share`` and a ``verdict`` for each ``url``.

    The longest matching rule applies, with ties broken by rule order. Unmatched pages are blocked if their template is
    rejected. Templates are trained on the rule verdicts and, where no rule matches, on the nullable ``is_bad`` label.

    Hosts are lower-cased (ASCII only). A URL that is null or has no ``://`` gets an empty host and path. Duplicate rows
    are counted separately, and a template with no labelled pages is allowed.
    """
    if not {rule.verdict for rule in rules} <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule must say {ALLOW} or {BLOCK}")
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    verdicts = {rule.name: rule.verdict for rule in reversed(rules)}
    block_rule_names = [name for name, verdict in verdicts.items() if verdict == BLOCK]

    def apply_rules(df: DataFrame) -> DataFrame:
        return df.withColumns({"host": host, "path": path}).withColumn(
            "rule", _match_longest_rule(rules)
        )

    is_blocked = when(col("rule").isNotNull(), col("rule").isin(block_rule_names))
    labelled = apply_rules(
        pages.select(
            "url",
            (lit(None) if is_bad is None else is_bad).cast("boolean").alias("is_bad"),
        )
    )

    def build_columns(lookup: Column) -> dict[str, Column]:
        is_rejected = coalesce(is_blocked, lookup["bad_share"] >= tree.reject_from)
        verdict = when(is_rejected, BLOCK).otherwise(ALLOW)
        return {
            "template": lookup["template"],
            "bad_share": lookup["bad_share"],
            "verdict": verdict,
        }

    return with_lookup_columns(
        apply_rules(pages),
        tree.key(),
        tree.learn(labelled, coalesce(is_blocked, "is_bad")),
        build_columns,
    )


def is_thin_content(html: Column, min_words: int = 40) -> Column:
    """Return whether the visible text has fewer than ``min_words`` distinct words, as a weak label for unlabelled pages."""
    non_content_pattern = (
        r"(?is)<(script|style|nav|footer)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
    )
    words = regexp_extract_all(
        regexp_replace(html, non_content_pattern, " "), lit(r"\p{L}+"), 0
    )
    return (
        size(array_distinct(transform(words, lambda word: xxhash64(word)))) < min_words
    )


def _skip_common_prefix(paths: DataFrame) -> DataFrame:
    """Extend each template by its tails' common prefix, or end it with ``**`` if they are all identical or unlabelled."""
    has_tail, fork = size("tail") > 0, col("fork")
    # The common prefix of the lexicographically smallest and largest tails is shared by all tails.
    mismatches = zip_with(
        F.min("tail"), F.max("tail"), lambda first, last: ~first.eqNullSafe(last)
    )
    first_mismatch = when(
        F.sum("labelled") > 0, array_position(mismatches, True).cast("int")
    )
    forks = aggregate_by_key(paths.filter(has_tail), ["template"], fork=first_mismatch)
    prefix = when(fork > 0, F.slice("tail", 1, fork - 1)).when(
        has_tail, array(lit("**"))
    )
    tail = when(fork > 0, F.slice("tail", fork, size("tail"))).otherwise(array())
    updates = {"template": concat_ws("/", "template", prefix), "tail": tail}
    return (
        paths.join(forks, "template", "left").withColumns(updates).select(paths.columns)
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def matches_rule(rule: UrlRule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        return host_matches & col("path").startswith(rule.path)

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    return coalesce(
        *(when(matches_rule(rule), rule.name) for rule in sorted_rules),
        lit(None).cast("string"),
    )
