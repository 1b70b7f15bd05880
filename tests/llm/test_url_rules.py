"""Compare indexed URL rule matching with a brute-force check of every rule, using synthetic URLs."""

import random
import re

import pyarrow as pa
import pytest

from tests.llm.corpora import collect_by_id, collect_rows, with_conflicting_columns
from tidevault.llm import url_rules
from tidevault.llm.url_rules import (
    build_default_rules,
    classify_urls,
    page_url_verdicts,
    build_pattern_rules,
    build_rule_index,
)

PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})


def lower(text):
    return text.encode().lower().decode()


def matches_pattern(pattern, url):
    start, body, end = re.fullmatch(
        r"(\|{0,2})(.*?)(\|?)", lower(pattern.removeprefix("@@"))
    ).groups()
    anchor = {"": "", "|": r"\A", "||": r"\A[^/?#]*://([^/?#]*[.@])?"}[start]
    body_regex = "".join(
        {"*": ".*", "^": r"([^a-z0-9]|\Z)"}.get(char, re.escape(char)) for char in body
    )
    return re.search(anchor + body_regex + (end and r"\Z"), lower(url), re.DOTALL)


def expected_verdict(url, site_rules=url_rules.SITE_RULES, patterns=url_rules.PATTERNS):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = lower(host_and_path.partition("/")[0])
    path = host_and_path[len(host) :]
    matches = [
        (len(h + p), a, h + p)
        for a, h, p in site_rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    if matches:
        return host, path, max(matches)[2], max(matches)[1]
    is_allowed = max(
        (
            pattern.startswith("@@")
            for pattern in patterns
            if matches_pattern(pattern, url or "")
        ),
        default=host != "",
    )
    return host, path, None, "allow" if is_allowed else "block"


def collect_verdicts(classified_df):
    rows = collect_by_id(classified_df, "page_id")
    return {
        key: (row["host"], row["path"], row["rule"], row["verdict"])
        for key, row in rows.items()
    }


def create_pages_df(spark, urls):
    return spark.createDataFrame(pa.table([range(len(urls)), urls], PAGE_SCHEMA))


def create_rules_df(spark, patterns):
    return build_pattern_rules(
        spark.createDataFrame(pa.table({"pattern": pa.array(patterns, pa.string())}))
    )


def test_sample_page_verdicts_match_reference(spark, datasets, capsys):
    data = datasets("sf0.1")
    classified_df = page_url_verdicts(spark, data.folder)
    assert collect_verdicts(classified_df) == {
        row["page_id"]: expected_verdict(row["url"]) for row in data.rows("pages")
    }
    classified_df.explain()
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|html", capsys.readouterr().out
    )


def test_classifies_edge_case_urls(spark):
    expected = {
        None: ("", "", None, "block"),
        "example.com/en/": ("", "", None, "block"),
        "HTTP://WWW.Example.COM/en/A?x=/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, "allow"),
        "://net/fr/\n://x": ("net", "/fr/\n://x", "net/fr/", "block"),
        "http://É\n.casino.org/"
        + "a/" * 50_000: ("É\n.casino.org", "/" + "a/" * 50_000, None, "block"),
        "http://alphabets.org/": ("alphabets.org", "/", None, "allow"),
        "https://en.wikipedia.org/wiki/Casino": (
            "en.wikipedia.org",
            "/wiki/Casino",
            None,
            "allow",
        ),
    }
    classified_df = classify_urls(
        with_conflicting_columns(create_pages_df(spark, list(expected))),
        build_default_rules(spark),
    )
    assert collect_verdicts(classified_df) == dict(enumerate(expected.values()))


def test_index_matches_brute_force_for_random_patterns(spark):
    rng = random.Random(0)

    def random_text(extra_tokens, num_tokens):
        return "".join(
            rng.choices(
                [
                    "ad",
                    "ads",
                    "B",
                    "7",
                    "é",
                    ".",
                    "/",
                    "-",
                    "?",
                    "(",
                    "\\",
                    *extra_tokens,
                ],
                k=num_tokens,
            )
        )

    prefixes = ["", "", "|h://", "||", "@@", "@@||"]
    suffixes = ["", "", "|"]
    patterns = [
        rng.choice(prefixes) + random_text("*^", 5) + rng.choice(suffixes)
        for _ in range(400)
    ]
    urls = [f"h://{random_text('', rng.randint(1, 14))}" for _ in range(600)]
    expected = {
        page_id: expected_verdict(url, (), patterns) for page_id, url in enumerate(urls)
    }
    assert 50 < sum(verdict[-1] == "block" for verdict in expected.values()) < 550
    assert (
        collect_verdicts(
            classify_urls(
                create_pages_df(spark, urls),
                create_rules_df(spark, [*patterns, None, ""]),
            )
        )
        == expected
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        pa.table({"token": ["com", "com", "com", "shop", "shop", "cart"]})
    )
    index_df = build_rule_index(
        create_rules_df(spark, ["||shop.com/cart^", "||shop.com/cart", "cart*"]),
        tokens_df,
    )
    token_by_rule = {row["rule"]: row["token"] for row in collect_rows(index_df)}
    assert token_by_rule == {
        "||shop.com/cart^": "cart",
        "||shop.com/cart": "shop",
        "cart*": "",
    }


@pytest.mark.parametrize("ids", [[], [1, 1, 1], [None, None, None]])
def test_classifies_each_row_regardless_of_id(spark, ids):
    urls = ["http://a.net/es/", "http://a.net/es/", "http://a.org/"][: len(ids)]
    results = collect_rows(
        classify_urls(
            spark.createDataFrame(pa.table([ids, urls], PAGE_SCHEMA)),
            build_default_rules(spark),
        )
    )
    assert sorted((row["url"], row["verdict"]) for row in results) == [
        (url, expected_verdict(url)[3]) for url in urls
    ]
