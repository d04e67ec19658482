"""Tests for URL rule matching against a brute-force reference, and for Bloom filter cascade exactness."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from binderlake.llm.bloom import MAX_BITS, build_cascade
from binderlake.llm.frames import working_tables
from binderlake.llm.queries import URL_RULES
from binderlake.llm.urls import apply_url_rules
from tests.llm.corpora import collect_checked_rows, table

RULE_SCHEMA = "verdict string, host string, path string"


@pytest.mark.parametrize(
    ("max_bits", "steps"), [(MAX_BITS, set()), (1, {"Join", "Exchange"})]
)
def test_verdicts_match_brute_force_search(spark, capsys, max_bits, steps):
    hosts = [
        "com",
        "WWW.Example.com",
        "a.www.example.com",
        "badexample.com",
        "x..net",
        "É.org",
        "net:80",
        "a." * 9_000,
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/es/é?x=/en/",
        "?a://com/",
        "/fr/#top",
        "/en/" + "p" * 50_000,
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        *(f"http://{host}{path}" for host, path in product(hosts, paths)),
    ] * 2
    rules = [*URL_RULES, ("block", "org", ""), ("allow", "net", "/es/é")]
    rules_df = table(
        spark,
        RULE_SCHEMA,
        [*rules, ("allow", "NET", "/fr/"), (None, "com", "/en"), ("allow", None, "/")],
    )
    pages_df = table(spark, "url string", list(zip(urls))).withColumns(
        {"host": lit("old"), "rule": lit(0)}
    )
    result_df = apply_url_rules(pages_df, rules_df, max_bits=max_bits)
    rows = collect_checked_rows(result_df)
    assert len(rows) == len(urls)
    for row in rows:
        host, path = re.match(
            r"([^/?#]*)([^?#]*)", (row["url"] or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matches = [
            (host_suffix + path_prefix, verdict)
            for verdict, host_suffix, path_prefix in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        rule, verdict = max(
            matches, key=lambda match: len(match[0]), default=(None, "allow")
        )
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
            host,
            path,
            rule,
            verdict,
        )
    result_df.explain(True)
    assert (
        set(re.findall("Join|Exchange|Python|Arrow", capsys.readouterr().out)) == steps
    )


def test_join_fallback_handles_skewed_hosts_and_urls(spark):
    urls = (
        ["http://a.net/es/same"] * 900
        + [f"http://example.com/en/{i}" for i in range(900)]
        + [None] * 900
    )
    result_df = apply_url_rules(
        table(spark, "url string", list(zip(urls))),
        table(spark, RULE_SCHEMA, URL_RULES),
        max_bits=1,
    )
    verdict_counts = Counter(
        (row["rule"], row["verdict"]) for row in collect_checked_rows(result_df)
    )
    assert verdict_counts == {
        ("net/es/", "block"): 900,
        ("example.com/en/", "block"): 900,
        (None, "allow"): 900,
    }


def test_handles_empty_rules_or_pages(spark):
    (row,) = collect_checked_rows(
        apply_url_rules(
            table(spark, "url string", [("http://a.com/",)]),
            table(spark, RULE_SCHEMA, []),
            "block",
        )
    )
    assert (row["rule"], row["verdict"]) == (None, "block")
    assert (
        collect_checked_rows(
            apply_url_rules(
                table(spark, "url string", []), table(spark, RULE_SCHEMA, URL_RULES[:1])
            )
        )
        == []
    )


def test_multilevel_cascade_is_exact_and_enforces_max_bits(spark):
    universe_df = spark.range(20_000, numPartitions=2).select(
        "id", col("id").cast("string").alias("key")
    )
    is_member = col("id") % 20 == 0
    with working_tables(spark) as store:
        cascade = build_cascade(universe_df.filter(is_member), universe_df, store)
        with pytest.raises(ValueError, match="bits"):
            build_cascade(universe_df, universe_df, store, max_bits=1_000)
    assert len(cascade.levels) > 2
    assert universe_df.filter(cascade.contains(col("key")) != is_member).isEmpty()


def test_multipage_level_has_expected_fill_ratio_and_contains_all_keys(spark):
    universe_df = spark.range(200_000, numPartitions=4).select(
        "id", col("id").cast("string").alias("key")
    )
    is_member = col("id") % 7 == 0
    with working_tables(spark) as store:
        cascade = build_cascade(universe_df.filter(is_member), universe_df, store)
    bitmap = cascade.levels[0].bitmap
    assert len(bitmap) > 20_000 and int.from_bytes(bitmap).bit_count() / len(
        bitmap
    ) == pytest.approx(3.5, abs=0.1)
    assert universe_df.filter(cascade.contains(col("key")) != is_member).isEmpty()
