"""Tests for URL filter verdicts against brute-force rule matching. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from playmart.llm.queries import SITE_RULES
from playmart.llm.url_filters import (
    UNWANTED_PATTERNS,
    index_rules,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from playmart.operators.frames import create_small_df
from tests.llm.support import ascii_lower, create_df_with_extra_columns
from tests.support import to_multiset, get_executed_plan

PAGES_SCHEMA = {"page_id": "bigint", "url": "string"}
SITES = [*SITE_RULES, ("block", "A+b.net", None), ("allow", "a+b.net", "/É(1)")]
SITES += [("block", None, "/"), ("allow", "com", "/de/"), SITE_RULES[0]]
PATTERNS = [
    *UNWANTED_PATTERNS,
    ("block", "track*er*.gif"),
    ("allow", "||ads.example.net/ok^"),
]
PATTERNS += [("block", "ban"), ("block", None), ("block", "")]


def compile_rules(spark, sites=SITES, patterns=PATTERNS):
    sites = create_small_df(
        spark, dict.fromkeys(["verdict", "host", "path"], "string"), sites
    )
    patterns = create_small_df(
        spark, dict.fromkeys(["verdict", "pattern"], "string"), patterns
    )
    return compile_site_rules(sites).union(compile_pattern_rules(patterns))


def matches_pattern(pattern: str, address: str) -> bool:
    wildcard_regexes = {"*": ".*", "^": r"([^\w.%-]|\Z)"}
    unanchored = pattern.removeprefix("||").removesuffix("|")
    body = "".join(
        wildcard_regexes.get(character, re.escape(character))
        for character in unanchored
    )
    start = r"([^/?#]*\.)?" if pattern.startswith("||") else ".*"
    end = r"\Z" if pattern.endswith("|") else ""
    return bool(
        re.match(start + body + end, address, re.IGNORECASE | re.DOTALL | re.ASCII)
    )


def reference_url_verdict(url: str | None) -> tuple:
    address = (url or "").partition("://")[2]
    host, path, rest = re.match(r"(?s)([^/?#]*)([^?#]*)(.*)", address).groups()
    host, matches = ascii_lower(host), []
    for verdict, site, path_prefix in SITES:
        if (
            site
            and f".{host}".endswith(f".{site.lower()}")
            and path.startswith(path_prefix or "")
        ):
            matches.append((True, site.lower() + (path_prefix or ""), verdict))
    matches += [
        (False, p, verdict)
        for verdict, p in PATTERNS
        if p and matches_pattern(p, host + path + rest)
    ]
    if not matches:
        return host, path, None, "allow", None
    is_site, _, verdict, name = max(
        (site, len(name), rule_verdict, name) for site, name, rule_verdict in matches
    )
    return host, path, name if is_site else None, verdict, None if is_site else name


def test_verdicts_match_brute_force_reference(awkward_spark):
    rng = random.Random(1)
    url_parts = [
        ["http://", "HTTPS://", "://", "http://", ""],
        ["", "www.", "ADS.", "roads.", "ads-x.", "my-bets.", "user@", "É."],
        [
            "example.org",
            "Example.ORG",
            "myexample.org",
            "org",
            "x.com",
            "a+b.net",
            "example.net",
        ],
        ["", "", "", ":80", "."],
        ["", *"/ /es/ /ES/ /es /en/12 /en/2 /de/a /fr/ /ok /okay /É(1)".split()],
        [
            "",
            "",
            "?to=http://x.com/de/",
            "#/es/",
            "/Tracker/1.GIF",
            "/a.exe",
            "/a.exe\n",
            "/urban",
        ],
    ]
    urls = ["".join(map(rng.choice, url_parts)) for _ in range(1_500)]
    urls += [None, "", "http://", "http://x.net/" + "a/" * 50_000 + "b.exe"]
    rows = [
        *enumerate(urls),
        (0, urls[0]),
        (None, "http://example.org/es/"),
        (1, "http://ads.net"),
    ]
    result_df = apply_url_rules(
        create_df_with_extra_columns(awkward_spark, PAGES_SCHEMA, rows),
        compile_rules(awkward_spark),
    )
    expected = [(page_id, *reference_url_verdict(url)) for page_id, url in rows]
    assert (
        len({row[3] for row in expected}) == 8 and len({row[5] for row in expected}) > 5
    )
    assert to_multiset(result_df) == to_multiset(expected)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(result_df)
    )


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    texts = "||common.rare.usual/", "rare.usual.x*/common/", "part"
    patterns = [("block", text) for text in texts]
    token_rows = [("common",)] * 9 + [("usual",)] * 5 + [("rare",)] + [("",)] * 9
    url_tokens_df = create_small_df(spark, {"token": "string"}, token_rows)
    index_df = index_rules(compile_rules(spark, [], patterns), url_tokens_df)
    token_by_rule = {row.name: row.token for row in index_df.collect()}
    assert [token_by_rule[text] for _, text in patterns] == ["rare", "usual", ""]


def test_handles_empty_input_and_rejects_unknown_verdict(spark):
    page_df = create_df_with_extra_columns(
        spark, PAGES_SCHEMA, [(1, "http://ads.net/a")]
    )
    assert (
        apply_url_rules(
            create_df_with_extra_columns(spark, PAGES_SCHEMA, []), compile_rules(spark)
        ).collect()
        == []
    )
    assert (
        apply_url_rules(page_df, compile_rules(spark, [], [])).first().verdict
        == "allow"
    )
    with pytest.raises(PySparkException, match="must allow or block"):
        apply_url_rules(page_df, compile_rules(spark, [], [("deny", "ads")]))
