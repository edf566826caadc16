"""All URLs and rules in these tests are synthetic."""

import random
import re
from urllib.parse import urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barvault.llm.prefix_join import prefix_join
from barvault.llm.url_filters import drop_blocked, classify_urls
from barvault.llm.url_spelling import normal_host, normal_path
from tests.llm.corpora import (
    assert_columns_preserved,
    make_df,
    to_sorted_tuples,
    with_colliding_columns,
)


def pages(spark, rows):
    return with_colliding_columns(
        make_df(spark, rows, page_id="int64", url="string", host="string")
    )


def make_rules_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, rows, host="string", path="string", verdict="string")
    )


def brute_force(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)|$", url).groups("")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


@pytest.mark.parametrize("longest_only", [False, True])
def test_prefix_join_matches_brute_force(spark, longest_only):
    rng = random.Random(0)
    keys, prefixes = (
        [
            "".join(rng.choices("a\x00é\uffff😀", k=rng.randrange(5)))
            for _ in range(count)
        ]
        for count in (600, 80)
    )
    prefixes_by_key = {
        key: sorted(x for x in set(prefixes) if key.startswith(x)) for key in keys
    }
    expected = [
        (key, x)
        for key in keys
        for x in prefixes_by_key[key][-1 if longest_only else 0 :]
    ]
    joined_df = prefix_join(
        make_df(spark, zip([*keys, None]), key="string"),
        make_df(spark, zip([*prefixes, None]), prefix="string"),
        longest_only,
    )
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(expected)


def test_prefix_join_spreads_skewed_prefix_across_partitions(spark, many_partitions):
    keys_df = spark.range(8000).selectExpr("concat('com.example.?/', id) AS key")
    joined_df = prefix_join(keys_df, make_df(spark, [("com.",)], prefix="string"))
    partition_ids_df = joined_df.selectExpr("spark_partition_id() AS task")
    partition_sizes = dict(partition_ids_df.groupBy("task").count().collect())
    assert (
        sum(partition_sizes.values()) == 8000 and max(partition_sizes.values()) < 1600
    )


def test_verdicts_match_brute_force(spark, many_partitions):
    rng = random.Random(0)

    def generate_host():
        return ".".join(
            rng.choices(["a", "ab", "a-b", "com", "é", ""], k=rng.randint(1, 4))
        )

    def generate_path():
        return "".join(rng.choices(["/", "/a", "/en", "/A.b"], k=rng.randrange(4)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    suffixes = ["", "", "?to=http://a.com/en", "#/en"]
    urls = [
        f"http://{generate_host().title()}{generate_path()}{rng.choice(suffixes)}"
        for _ in range(1500)
    ]
    pages_df = pages(spark, enumerate(urls))
    rules_df = make_rules_df(spark, rules)
    expected = [(n, *brute_force(url, rules)) for n, url in enumerate(urls)]
    assert to_sorted_tuples(classify_urls(pages_df, rules_df)) == to_sorted_tuples(
        expected
    )

    filtered_df = drop_blocked(pages_df, rules_df)
    allowed = [row[:1] for row in expected if row[4] == "allow"]
    assert 300 < len(allowed) < 1200 and to_sorted_tuples(
        filtered_df.select("page_id")
    ) == to_sorted_tuples(allowed)
    assert_columns_preserved(filtered_df, pages_df)


def test_classify_urls_handles_url_and_rule_edge_cases(spark):
    rules = [
        ("Example.COM", None, "allow"),
        *[("example.com", "/both", verdict) for verdict in ("allow", "block", "allow")],
        ("example.com", "/unsure", None),
        ("example.com", "/?", "block"),
        (None, "", "allow"),
        ("org", "/", "allow"),
    ]
    long_host = "a." * 50_000 + "example.com"
    long_path = "/both" * 50_000
    cases = [
        (1, None, "", "", None, "block"),
        (2, "", "", "", None, "block"),
        (3, "example.com/both", "", "", None, "block"),
        *[(None, "x://EXAMPLE.com?a/b", "example.com", "", "example.com", "allow")] * 2,
        (4, "http://badexample.com/", "badexample.com", "/", None, "block"),
        (4, "http://example.com/?", "example.com", "/", "example.com", "allow"),
        (
            5,
            "http://example.com/unsure",
            "example.com",
            "/unsure",
            "example.com/unsure",
            "block",
        ),
        (6, "http://example.org", "example.org", "", None, "block"),
        (7, "http://example.org/\n", "example.org", "/\n", "org/", "allow"),
        (
            8,
            f"://{long_host}{long_path}",
            long_host,
            long_path,
            "example.com/both",
            "block",
        ),
    ]
    pages_df = pages(spark, [case[:2] for case in cases])
    classified_df = classify_urls(
        pages_df, make_rules_df(spark, rules), default="block"
    )
    assert to_sorted_tuples(classified_df) == to_sorted_tuples(
        (case[0], *case[2:]) for case in cases
    )


def test_classify_urls_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            pages(spark, []), make_rules_df(spark, [("com", "/", "block")])
        ).collect()
        == []
    )
    classified_df = classify_urls(
        pages(spark, [(1, "http://a.com/")]), make_rules_df(spark, [])
    )
    assert to_sorted_tuples(classified_df) == [(1, "a.com", "/", None, "allow")]


@pytest.mark.parametrize(
    ("host", "expected"),
    [
        ("name:word@Example.COM.:8080", "example.com"),
        ("%45xample。com", "example.com"),
        ("BÜCHER.example", "xn--bcher-kva.example"),
        ("[2001:DB8::1]:443", "[2001:db8::1]"),
        ("a？b.example", "a？b.example"),
        ("a%23b..example", "a%23b..example"),
        ("", ""),
    ],
)
def test_normalizes_hosts(host, expected):
    assert normal_host(host) == expected


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from(["a", "b.", ".", ".."]), min_size=1),
    st.text("%/.26eEfF é"),
)
def test_path_normalization_matches_urljoin_and_is_idempotent(segments, text):
    path = "/" + "/".join(segments)
    assert f"http://h{normal_path(path)}" == urljoin("http://h/", f".{path}")
    assert normal_path(normal_path(f"/{text}")) == normal_path(f"/{text}")


def test_normalization_prevents_obfuscated_urls_from_bypassing_rules(spark):
    rules = [("example.com", "/ads/", "block"), ("example.com", "/.", "block")]
    rules += [
        ("Bücher.example", "/é", "block"),
        ("example.net.", "/", "block"),
        (None, "/", None),
    ]
    obfuscated_urls = [
        "http://user@www.EXAMPLE.com.:8080/ads/1",
        "http://example.com/x/%2e%2E/%61ds/",
        f"http://example.com{'/x' * 50_000}{'/..' * 50_000}/.git",
        "http://xn--bcher-kva.example/%c3%a9t%C3%A9",
        *["http://example.net?page=1"] * 2,
    ]
    allowed_urls = [
        None,
        "",
        "http://example.com@example.org/ads/",
        "http://example.com/ads%2F",
    ]
    pages_df = pages(spark, enumerate([*obfuscated_urls, *allowed_urls]))
    rules = make_rules_df(spark, rules)
    assert drop_blocked(pages_df, rules).count() == pages_df.count()
    filtered_df = drop_blocked(pages_df, rules, normalize=True)
    assert to_sorted_tuples(filtered_df.select("url")) == to_sorted_tuples(
        zip(allowed_urls)
    )
    assert_columns_preserved(filtered_df, pages_df)
    classified_rows = to_sorted_tuples(classify_urls(pages_df, rules, normalize=True))
    assert classified_rows[1] == (
        1,
        "example.com",
        "/ads/",
        "example.com/ads/",
        "block",
    )
