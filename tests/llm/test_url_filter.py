"""Tests for explicit and mined URL filtering rules. All hosts are synthetic."""

import random

from landfall.llm import queries
from landfall.llm.url_filter import classify_urls, mine_url_rules, create_site_rules
from tests.support import assert_rows, make_df

PAGE_SCHEMA = "page_id bigint, url string"
LABELLED_URL_SCHEMA = "url string, blocked boolean"


def test_longest_matching_site_rule_takes_precedence(spark):
    expected = {
        "http://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/x": ("example.net:80", "/x", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://a.example.com/de/\nx": (
            "a.example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        "?u=a://É.org/fr/b://c.net/": ("É.org", "/fr/b://c.net/", "org/fr/", "allow"),
        f"a://{'x.' * 50_000}net/": (f"{'x.' * 50_000}net", "/", "net/", "block"),
        "example.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [*enumerate(expected), (3, "x://net/"), (None, "x://net/")]
    verdicts = queries.classify_pages(
        make_df(spark, PAGE_SCHEMA, pages), make_df(spark, LABELLED_URL_SCHEMA, [])
    )
    assert_rows(
        verdicts.drop("mined_rule"),
        [(page_id, *expected[url]) for page_id, url in pages],
    )


def test_empty_input_returns_no_verdicts(spark):
    assert (
        queries.classify_pages(
            make_df(spark, PAGE_SCHEMA, []), make_df(spark, LABELLED_URL_SCHEMA, [])
        ).collect()
        == []
    )


def test_token_rules_are_mined_pruned_and_applied_to_unseen_urls(spark):
    rng = random.Random(0)
    labelled_urls = [(None, True), ("http://odd.test/", None)]
    for i in range(1500):
        host = rng.choice(["free", "news", "shop", "wiki", "blog", "casino"])
        topic = rng.choice(["pills", "cars", "food", "maps", "jobs"])
        is_blocked = host == "casino" or (host, topic) == ("free", "pills")
        labelled_urls.append(
            (f"http://{host}.test/{topic}/{i}", is_blocked ^ (rng.random() < 0.02))
        )
    long_path = "/".join(first + second for first in "abcdef" for second in "abcdef")
    labelled_urls += [(f"http://casino.test/{long_path}/{i}", True) for i in range(3)]
    labelled_urls += [("http://rare.test/", True)] * 50
    mined_rules = mine_url_rules(make_df(spark, LABELLED_URL_SCHEMA, labelled_urls))
    assert_rows(
        mined_rules.select("tokens"),
        [(["host:casino"],), (["host:free", "path:pills"],)],
    )

    expected = {
        "https://my.FREE.example/cheap-pills": ("block", "host:free path:pills"),
        "https://free.example/cars": ("allow", None),
        "https://pills.example/free": ("allow", None),
        "https://casino7.example": ("block", "host:casino"),
        "https://casino.museum/history": ("allow", "host:casino"),
    }
    schema = "url string, verdict int, found int, salt int"
    pages = make_df(spark, schema, [(url, 0, 1, 2) for url in expected])
    verdicts = classify_urls(
        pages,
        create_site_rules(spark, [("allow", "museum/")]),
        mined_rules,
        id_column="salt",
    )
    assert_rows(
        verdicts.select("url", "verdict", "mined_rule", "found", "salt"),
        [(url, *outcome, 1, 2) for url, outcome in expected.items()],
    )


def test_mines_rules_from_long_urls_without_enumerating_all_subsets(spark):
    padding = "/".join(first + second for first in "bcdefg" for second in "abcdef")
    blocked_by_path = {"a/dz/z": True, "a/dz": False, "a/z": False, "dz/z": False}
    labelled_urls = [
        (f"x://same/{padding}/{path}/{i}", is_blocked)
        for path, is_blocked in blocked_by_path.items()
        for i in range(10)
    ]
    mined_rules = mine_url_rules(make_df(spark, LABELLED_URL_SCHEMA, labelled_urls))
    assert_rows(
        mined_rules.drop("anchor"), [(["path:a", "path:dz", "path:z"], 10, 1.0)]
    )
