"""Test URL rule matching against a brute-force reference. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from unittest.mock import patch

import pytest

from tests.llm.corpus import lowercase_ascii, add_conflicting_columns
from tests.support import assert_matches_sql, to_multiset, get_executed_plan
from yearloom.frames import create_small_df
from yearloom.llm import tables
from yearloom.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from yearloom.llm.url_rules import ALLOW, BLOCK, RULES_SCHEMA, judge_urls


def apply_url_rules(spark, pages, rules, **options):
    pages = add_conflicting_columns(
        create_small_df(spark, pages, "page_id bigint, url string")
    )
    return judge_urls(pages, create_small_df(spark, rules, RULES_SCHEMA), **options)


def reference_verdict(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(domain + prefix), len(domain), action, domain + prefix)
        for action, domain, prefix in rules
        if f".{lowercase_ascii(host)}".endswith(f".{domain}")
        and path.startswith(prefix)
    ]
    *_, action, rule = max(matching_rules, default=(ALLOW, None))
    return url, rule, action


def test_verdicts_match_hand_computed_values(spark):
    long_url_parts = "a." * 5000 + "net", "/es" * 5000
    expected = {
        "http://WWW.Example.com/en/?x=/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://a.example.com/en/#top": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, BLOCK),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, BLOCK),
        "://É.NET/fr/a\nb": ("É.net", "/fr/a\nb", "net/fr/", BLOCK),
        "x://" + "".join(long_url_parts): (*long_url_parts, "net/es/", BLOCK),
        "example.com/en/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    invalid_rules = [
        (None, "net", "/"),
        ("warn", "net", "/"),
        (ALLOW, None, "/"),
        (ALLOW, "ne", "t"),
    ]
    pages = [(None, url) for url in expected] * 2 + list(enumerate(expected))
    actual_df = apply_url_rules(
        spark, pages, [*URL_RULES, *URL_RULES, *invalid_rules], default=BLOCK
    )
    assert to_multiset(actual_df) == to_multiset(
        (page_id, url, *expected[url]) for page_id, url in pages
    )


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, 0])
def test_prefix_collisions_and_tied_rules_match_reference(spark, broadcast_bytes):
    rng = random.Random(0)

    def random_host_and_path(max_segments):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_segments)))
        return host, "".join(
            rng.choices(["/", "/a", "/ab"], k=rng.randrange(max_segments))
        )

    rules = [(rng.choice([ALLOW, BLOCK]), *random_host_and_path(4)) for _ in range(300)]
    urls = ["http://" + "".join(random_host_and_path(6)) for _ in range(500)]
    with patch.object(tables, "BROADCAST_BYTES", broadcast_bytes):
        actual_df = apply_url_rules(spark, enumerate(urls), rules, prefix_bytes=1)
    assert to_multiset(actual_df["url", "rule", "verdict"]) == to_multiset(
        reference_verdict(url, rules) for url in urls
    )


def test_handles_empty_rules_and_empty_pages(spark):
    (verdict,) = apply_url_rules(spark, [(1, "http://a/")], []).collect()
    assert tuple(verdict) == (1, "http://a/", "a", "/", None, ALLOW)
    assert apply_url_rules(spark, [], URL_RULES).collect() == []


def test_sample_query_matches_sql_uses_equi_join_and_prunes_html_column(
    spark, small_dir
):
    verdicts_df = url_verdicts(spark, small_dir)
    assert_matches_sql(verdicts_df, URL_VERDICTS_SQL, small_dir)
    plan = get_executed_plan(verdicts_df)
    assert "HashJoin [prefix" in plan and not re.search("html|NestedLoop|Python", plan)
