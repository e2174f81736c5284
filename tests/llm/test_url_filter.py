"""Tests for URL rules and the Bloom filter cascade. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import assert_matches_sql, with_conflicting_columns, write_source
from tillroll.llm.bloom_cascade import cascade_contains_any, build_bloom_cascade
from tillroll.llm.queries import url_verdicts
from tillroll.llm.statements import URL_VERDICTS
from tillroll.llm.url_filter import filter_urls
from tillroll.operators.frames import create_small_dataframe

# Maps each URL to its expected (rule, verdict).
CASES = {
    None: (None, "allow"),
    "": (None, "allow"),
    "spam-farm.example.com/en/": (None, "allow"),
    "https://": (None, "allow"),
    "https://a.NET/x": ("net/", "block"),
    "https://a.net?x=/": (None, "allow"),
    "https://planet/x": (None, "allow"),
    "https://example.net/en/": ("example.net/en/", "allow"),
    "https://example.net/EN/": ("net/", "block"),
    "https://adult-x.example.net/en/1#top": ("example.net/en/", "allow"),
    "https://myexample.com/de/": (None, "allow"),
    "ftp://m.example.com/de/?to=http://a.org/fr/": ("example.com/de/", "block"),
    "http://É.org/fr/é\n": ("org/fr/", "allow"),
    "http://www.Spam-Farm.example.com": (None, "block"),
    "http://user@free-bets.example.com.:8080/en/": (None, "block"),
    "http://no-spam-farm.example.com/": (None, "allow"),
    f"http://{'a.' * 20_000}casino-win.example.com/{'b/' * 20_000}": (None, "block"),
}


def make_pages_df(spark, urls):
    return create_small_dataframe(spark, enumerate(urls), "page_id bigint, url string")


def make_blocklist_df(spark, *sites):
    return create_small_dataframe(spark, zip(sites), "site string")


def test_cascade_is_compact_and_exact_on_key_universe(spark):
    universe_df = spark.range(60_000).select(F.col("id").cast("string").alias("key"))
    members_df = spark.range(0, 90_000, 15).select(
        F.col("id").cast("string").alias("key")
    )
    levels = build_bloom_cascade(
        members_df, universe_df.union(universe_df), max_bytes=10**6
    )
    matches = universe_df.filter(
        cascade_contains_any(spark, levels, F.array("key"))
    ).collect()
    assert sorted(int(row.key) for row in matches) == list(range(0, 60_000, 15))
    assert len(levels) > 3 and sum(level.words.nbytes for level in levels) < 2 * 6_000


def test_verdicts_match_reference_sql(spark, sample_corpus, capsys):
    verdicts_df = url_verdicts(spark, sample_corpus)
    assert_matches_sql(verdicts_df, URL_VERDICTS, sample_corpus, "pages")
    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Join", "Exchange", "html"))


def test_edge_case_urls(spark, tmp_path):
    pages_df = make_pages_df(spark, CASES)
    null_id_df = pages_df.withColumn("page_id", F.lit(None))
    source = write_source(
        tmp_path,
        pages=with_conflicting_columns(pages_df.union(pages_df).union(null_id_df)),
    )
    verdicts_df = url_verdicts(spark, source)
    assert_matches_sql(verdicts_df, URL_VERDICTS, source, "pages")
    rows = verdicts_df.dropna(subset="page_id").collect()
    assert {row.page_id: (row.rule, row.verdict) for row in rows} == dict(
        enumerate(CASES.values())
    )


def test_blocklist_supports_path_prefixes(spark):
    blocklist_df = make_blocklist_df(
        spark, " A.org/ads ", "b.org/x/y/", "xxx", "xxx", "", None
    )
    expected_by_url = {
        "http://m.a.org/ads": True,
        "http://a.org/ads/1?x": True,
        "http://a.org/adsl/": False,
        "http://a.org/": False,
        "http://b.org/x/y/z/w": True,
        "http://b.org/x/": False,
        "http://c.xxx": True,
        None: False,
    }
    verdicts_df = filter_urls(make_pages_df(spark, expected_by_url), blocklist_df)
    assert dict(verdicts_df.select("url", "listed").collect()) == expected_by_url


def test_oversized_blocklist_is_applied_in_chunks(spark):
    pages_df = make_pages_df(spark, [f"http://www.site{i}.org/" for i in range(1_500)])
    blocklist_df = make_blocklist_df(
        spark, *[f"site{i}.org" for i in range(0, 1_500, 5)]
    )
    blocked_df = filter_urls(pages_df, blocklist_df, max_cascade_bytes=256).filter(
        "verdict = 'block'"
    )
    assert sorted(row.page_id for row in blocked_df.collect()) == list(
        range(0, 1_500, 5)
    )


def test_empty_tables(spark):
    empty_blocklist_df = make_blocklist_df(spark)
    blocklist_df = make_blocklist_df(spark, "a.org")
    assert (
        filter_urls(make_pages_df(spark, ["http://a.org/"]), empty_blocklist_df)
        .first()
        .verdict
        == "allow"
    )
    assert filter_urls(make_pages_df(spark, []), blocklist_df).collect() == []


def test_rejects_invalid_rule_verdict(spark):
    with pytest.raises(ValueError, match="allow or block"):
        filter_urls(
            make_pages_df(spark, []), make_blocklist_df(spark), {"org/": "deny"}
        )
