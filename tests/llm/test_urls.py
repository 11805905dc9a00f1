from __future__ import annotations

import random
import re

import pytest

from stayframe.llm.urls import RULE_SCHEMA, apply_url_rules
from stayframe.workspace import create_small_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, session_settings


def judged(spark, pages, rules, **options):
    pages = with_conflicting_columns(
        create_small_table(spark, pages, "page_id long, url string")
    )
    return apply_url_rules(
        pages, create_small_table(spark, rules, RULE_SCHEMA), **options
    )


def test_host_and_path_matching_and_rule_precedence(spark):
    rules = [
        ("allow", "ORG", "/"),
        ("block", "example.org", "/en/1"),
        ("allow", "example.org", "/en/1"),
        ("allow", "a.net", "/"),
        ("block", "net", "/xy"),
        ("block", "bare.com", None),
        ("block", None, "/"),
    ]
    cases = [
        (
            1,
            "https://WWW.Example.org/en/123?x=/#y",
            "www.example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        (2, "https://notexample.org/en/1", "notexample.org", "/en/1", "org/", "allow"),
        (3, "https://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        (4, "https://example.org?/en/1", "example.org", "", None, "allow"),
        (5, "https://example.org:80/en/1", "example.org:80", "/en/1", None, "allow"),
        (6, "http://a.net/xyz", "a.net", "/xyz", "net/xy", "block"),
        (7, "x://Ä.bare.com", "Ä.bare.com", "", "bare.com", "block"),
        (8, "example.org/en/1", "", "", None, "allow"),
        (9, None, "", "", None, "allow"),
        (9, None, "", "", None, "allow"),
        (
            None,
            "a://org/b://c/" + "z" * 50_000,
            "org",
            "/b://c/" + "z" * 50_000,
            "org/",
            "allow",
        ),
    ]
    result_df = judged(spark, [case[:2] for case in cases], rules)
    assert_same_rows(
        result_df, [(page_id, *expected) for page_id, _, *expected in cases]
    )
    assert not re.search("Python|Arrow|NestedLoop", physical_plan(result_df))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_matches_brute_force_with_prefix_collisions_and_host_skew(
    spark, broadcast_limit
):
    rng = random.Random(1)

    def generate_url_parts():
        return ".".join(rng.choices("abc", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=3)
        )

    rules = [
        (
            rng.choice(["allow", "block"]),
            generate_url_parts()[0],
            generate_url_parts()[1][: rng.randint(2, 4)],
        )
        for _ in range(300)
    ]
    url_parts = [
        generate_url_parts() if page_id % 3 else ("a.b", "/xyx")
        for page_id in range(900)
    ]

    def resolve_verdict(host, path):
        matches = [
            (
                len(rule_host + path_prefix),
                verdict,
                len(rule_host),
                rule_host + path_prefix,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        return (max(matches)[3], max(matches)[1]) if matches else (None, "block")

    pages = [
        (page_id, f"http://{host}{path}")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual = judged(spark, pages, rules, default="block", prefix_bytes=1).collect()
    assert_same_rows(
        actual,
        [
            (page_id, *parts, *resolve_verdict(*parts))
            for page_id, parts in enumerate(url_parts)
        ],
    )


def test_handles_empty_input_and_rejects_unknown_verdicts(spark):
    assert judged(spark, [], [("block", "org", "/")]).isEmpty()
    assert_same_rows(
        judged(spark, [(1, "a://b/c")], []), [(1, "b", "/c", None, "allow")]
    )
    with pytest.raises(ValueError, match="verdict"):
        judged(spark, [], [("deny", "org", "/")])
