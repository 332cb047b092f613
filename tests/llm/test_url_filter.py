"""Tests for the Bloom filter cascade and for URL classification against a brute-force reference."""

import random
import re

import pytest
from pyspark.sql import functions as F

from reeltally.llm.bloom_cascade import BloomCascade
from reeltally.llm.queries import URL_RULES, url_verdicts
from reeltally.llm.url_filter import drop_blocked, classify_urls
from tests.helpers import assert_same_rows
from tests.llm.helpers import assert_query_matches_sql, physical_plan, table

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://EXAMPLE.Com/en/x?q=/a#b",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://a.www.example.com/en/",
    "http://example.com:80/en/",
    "http://example.com",
    "http://example.com?/en/",
    "http://Ä.net/es/\n?next=http://a.com/",
    "http://.net/fr/",
    "http://" + "a." * 50_000 + "net/es/" + "x" * 100_000,
]


def pages(spark, rows):
    return table(spark, rows, "page_id bigint, url string")


def make_rules_df(spark, rows):
    return table(spark, rows, "verdict string, host string, path string")


def brute_force(page_id, url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return page_id, host, path, rule, verdict


def test_multilevel_cascade_is_exact_and_compact(spark):
    universe = spark.range(60_000).select((F.col("id") % 50_000).alias("key"))
    cascade = BloomCascade.build(universe.filter("key % 10 = 0"), universe, 50_000)
    assert universe.filter(
        cascade.contains(F.col("key")) != F.expr("key % 10 = 0")
    ).isEmpty()
    assert len(cascade.levels) > 3
    assert cascade.n_bytes() < 2 * 5_000


def test_classify_urls_matches_brute_force(spark):
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/", k=rng.randint(0, 3)))

    rules = [
        *URL_RULES,
        *(
            (rng.choice(["allow", "block"]), *random_host_and_path())
            for _ in range(150)
        ),
    ]
    urls = EDGE_CASE_URLS + [
        "https://" + "".join(random_host_and_path()) for _ in range(1_000)
    ]
    rows = [*enumerate(urls), (4, urls[4]), (None, urls[4])]
    invalid_rules = [
        (None, "com", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        ("maybe", "a", "/"),
    ]
    rules_df = make_rules_df(
        spark, [*rules, *rules[:9], *invalid_rules, ("block", "C", None)]
    )
    expected = [brute_force(*row, [*rules, ("block", "c", "")]) for row in rows]
    assert_same_rows(classify_urls(pages(spark, rows), rules_df), expected)


def test_oversized_rule_list_is_split_across_cascades(spark, monkeypatch):
    monkeypatch.setattr("reeltally.llm.bloom_cascade.MAX_BYTES", 64)
    rules = [*URL_RULES]
    for n in range(40):
        rules += [("block", f"s{n}.com", "/"), ("allow", f"s{n}.com", "/a/")]
        rules += [("block", f"w.s{n}.com", "/")]
    host_paths = [
        f"{sub}s{n}.com/{path}/"
        for n in range(45)
        for sub in ("", "w.")
        for path in "ab"
    ]
    rows = list(
        enumerate(EDGE_CASE_URLS + [f"http://{host_path}" for host_path in host_paths])
    )
    rows += [rows[4], (None, rows[4][1])]
    with pytest.raises(ValueError, match="would take over"):
        classify_urls(pages(spark, rows), make_rules_df(spark, rules))
    classified_df = classify_urls(
        pages(spark, rows), make_rules_df(spark, rules), rules_per_cascade=45
    )
    assert_same_rows(classified_df, [brute_force(*row, rules) for row in rows])
    assert not re.search("Join|Exchange|Python|Arrow", physical_plan(classified_df))


def test_drop_blocked_preserves_schema_across_cascades(spark):
    pages_df = pages(spark, enumerate(EDGE_CASE_URLS))
    allowed_df = drop_blocked(
        pages_df, make_rules_df(spark, URL_RULES), rules_per_cascade=3
    )
    assert (allowed_df.dtypes, allowed_df.count()) == (
        pages_df.dtypes,
        len(EDGE_CASE_URLS) - 4,
    )


def test_drops_blocked_pages_and_handles_empty_inputs(spark):
    pages_df = pages(spark, enumerate(EDGE_CASE_URLS))
    allowed_df = drop_blocked(pages_df, make_rules_df(spark, URL_RULES))
    assert (allowed_df.dtypes, allowed_df.count()) == (
        pages_df.dtypes,
        len(EDGE_CASE_URLS) - 4,
    )
    assert drop_blocked(pages_df, make_rules_df(spark, []), default="block").isEmpty()
    assert classify_urls(pages(spark, []), make_rules_df(spark, URL_RULES)).isEmpty()


def test_query_matches_sql_without_joins_shuffles_or_udfs(spark, sample):
    assert_query_matches_sql(spark, url_verdicts, sample)
    assert not re.search(
        "Join|Exchange|Python|Arrow|html", physical_plan(url_verdicts(spark, sample))
    )
