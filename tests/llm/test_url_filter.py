import random
import re

import pyarrow as pa
from pyspark.sql.functions import col

from costlane.llm import queries
from costlane.llm.url_filter import TemplateTree, is_thin_content, classify_urls
from tests.llm.corpora import assert_empty, generate_text, table, with_clashing_columns
from tests.support.compare import assert_rows_equal, collect_tuples


def create_pages_df(spark, rows):
    return table(spark, rows, url=pa.string(), spam=pa.bool_())


def classify_with_reference(url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    host_rules = [
        rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule and rule.verdict


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://A.Example.NET/en/1?x=/#y",
        "http://example.net/EN/",
        "x://net",
    ]
    urls += [
        "http://net/",
        "http://internet/",
        "http://example.net:80/",
        "http://badexample.com/de/",
    ]
    urls += [
        "http://a.org?u=http://b.net/",
        "http://example.com/de/\n",
        "http://a.org/" + "deep/" * 5000,
    ]
    urls += ["http://É.ORG/fr/", "http://net/"]
    pages_df = with_clashing_columns(
        create_pages_df(spark, [(url, None) for url in urls]),
        "host",
        "rule",
        "template",
        "verdict",
    )
    classified_df = classify_urls(
        pages_df, queries.URL_RULES, tree=TemplateTree(depth=2)
    )
    expected = [
        (
            url,
            *classify_with_reference(url)[:3],
            classify_with_reference(url)[3] or "allow",
            "my key",
        )
        for url in urls
    ]
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict", "key"), expected
    )


def test_templates_generalise_and_block_by_smoothed_spam_rate(spark):
    rng = random.Random(14)
    rows = [
        (f"http://shop.test/tag/{generate_text(rng, 1, 10**9)}/{n}", True)
        for n in range(30)
    ]
    rows += [(f"http://shop.test/item/{n}.html", n < 2) for n in range(30)]
    rows += [("http://shop.test/tag/manuals/1", False)] * 10 + [
        ("http://once.test/ad/1", True)
    ]
    # No language has enough labels on its own, but their spam rates match, so they share a template.
    rows += [
        (f"http://ads.test/{lang}/offer/{n}", True)
        for lang in ("de", "en", "fr")
        for n in range(4)
    ]
    expected = {
        "http://shop.test/tag/unseen/77": ("shop.test/tag/*/{n}", "block"),
        "http://shop.test/tag/manuals/2": ("shop.test/tag/manuals/{n}", "allow"),
        "http://shop.test/item/999.html": ("shop.test/item/{n}.html", "allow"),
        "http://other.test/tag/unseen/77": ("other.test/tag/unseen/{n}", "allow"),
        "http://once.test/ad/2": ("once.test/ad/{n}", "allow"),
        "http://ads.test/fr/offer/9": ("ads.test/(de|...)/offer/{n}", "block"),
        "http://ads.test/help/0123456789abcdef01": ("ads.test/help/{id}", "allow"),
    }
    classified_df = classify_urls(
        create_pages_df(spark, [*rows, *((url, None) for url in expected)]),
        [],
        col("spam"),
    )
    unlabelled_df = classified_df.filter("spam is null").select(
        "url", "template", "verdict"
    )
    assert_rows_equal(
        unlabelled_df, [(url, *result) for url, result in expected.items()]
    )


def test_distinguishes_branches_at_any_depth(spark):
    shallow_prefix = "near.test/a/b/c/d/e/f"
    deep_prefix = "far.test" + "/deep" * 2000
    rows, expected = [], {}
    for prefix in (shallow_prefix, deep_prefix):
        for branch, verdict in (("spam", "block"), ("article", "allow")):
            rows += [
                (f"http://{prefix}/{branch}/{n}", verdict == "block") for n in range(20)
            ]
            expected[f"http://{prefix}/{branch}/99"] = (
                f"{prefix}/{branch}/**",
                verdict,
            )
        expected[f"http://{prefix}"] = (prefix, "allow")
    expected |= {
        f"http://new.test/a/b/c/d/e/f/{suffix}": ("new.test/a/b/c/d/e/f/**", "allow")
        for suffix in ("g", "h/i")
    }
    classified_df = classify_urls(
        create_pages_df(spark, [*rows, *((url, None) for url in expected)]),
        [],
        col("spam"),
    )
    unlabelled_df = classified_df.filter("spam is null").select(
        "url", "template", "verdict"
    )
    assert_rows_equal(
        unlabelled_df, [(url, *result) for url, result in expected.items()]
    )


def test_detects_thin_content_from_visible_words(spark):
    text = generate_text(random.Random(15), 200)
    rows = [
        (f"<p>{text}</p>", False),
        (f"<script>{text}</script>Gone", True),
        ("buy " * 99, True),
        (None, None),
    ]
    assert_rows_equal(
        table(spark, rows, html=pa.string()).withColumn(
            "thin", is_thin_content(col("html"))
        ),
        rows,
    )


def test_empty_input_returns_no_rows(spark):
    assert_empty(classify_urls(create_pages_df(spark, []), queries.URL_RULES))


def test_url_verdicts_match_reference(spark, data_dir, duck):
    urls = dict(duck.sql("SELECT page_id, url FROM pages").fetchall())
    classified_rows = collect_tuples(queries.url_verdicts(spark, data_dir))
    assert sorted(row[0] for row in classified_rows) == sorted(urls)
    for page_id, host, path, rule, verdict, _, bad_share in classified_rows:
        *expected_fields, rule_verdict = classify_with_reference(urls[page_id])
        assert [host, path, rule, verdict] == [
            *expected_fields,
            rule_verdict or ("block" if bad_share >= 0.8 else "allow"),
        ]
