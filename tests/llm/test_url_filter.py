"""Test URL filtering against a brute-force reference that evaluates every rule on every URL."""

import random
import re

import pytest

from starloom.llm import queries
from starloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    default_rules,
    index_rules,
    classify_urls,
    rule_table,
)
from tests.llm.support import ascii_lower, sample_dir, table
from tests.support.compare import assert_rows_equal, create_df, read_rows

PAGE_SCHEMA = "page_id bigint, url string"
SITE_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def _split_url(url):
    host, path, query = re.match(
        r"([^/?#]*)([^?#]*)([^#]*)", (url or "").partition("://")[2]
    ).groups()
    return ascii_lower(host), path, query


def _find_site_rule(url):
    host, path, _ = _split_url(url)
    matching_rules = [
        (h + p, action)
        for h, p, action in SITE_RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None))


def _matches_at(pattern, text, pos):
    """Match one character at a time, without regular expressions."""
    if pattern in ("", "|"):
        return not pattern or pos == len(text)
    pattern_char = pattern[0]
    rest = pattern[1:]
    char = text[pos : pos + 1]
    if pattern_char == "*":
        return any(
            _matches_at(rest, text, next_pos) for next_pos in range(pos, len(text) + 1)
        )
    if pattern_char == "^" and pos in (0, len(text)) and _matches_at(rest, text, pos):
        return True
    char_matches = (
        not (char.isascii() and char.isalnum())
        if pattern_char == "^"
        else char == pattern_char
    )
    return bool(char) and char_matches and _matches_at(rest, text, pos + 1)


def _matches(rule, url):
    host, text, pattern = _split_url(url)[0], "".join(_split_url(url)), rule.pattern
    if not rule.match_case:
        text, pattern = ascii_lower(text), ascii_lower(pattern)
    if pattern.startswith("||"):
        return any(
            _matches_at(pattern[2:], text, pos)
            for pos, c in enumerate(f".{host}")
            if c == "."
        )
    return _matches_at(
        pattern[1:] if pattern.startswith("|") else f"*{pattern}", text, 0
    )


def test_site_rules_handle_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "http://net",
            "http://net/",
            "http://a.NET/?x",
            "http://internet/",
        ),
        *(
            "https://Example.net/en/1#top",
            "https://example.net/EN/1",
            "https://myexample.net/en/",
            "x://a.net?/",
        ),
        *(
            "http://example.net:80/",
            "http://a.org/fr/?u=http://b.net/",
            "http://a.com/b.net/",
            "http://É.org/fr/\n",
        ),
        *(
            "http://example.com/de",
            "http://u@x.example.com/de/" + "long/" * 50_000,
            "http://a.net/",
            "http://a.net/",
        ),
    ]
    pages_df = table(
        spark,
        [(None, url) for url in urls],
        PAGE_SCHEMA,
        clashing="subject winner token host row",
    )
    classified_df = classify_urls(
        pages_df, rule_table(spark, queries.SITE_RULES * 2), default="neither"
    )
    expected = [
        (
            url,
            *_split_url(url)[:2],
            _find_site_rule(url)[0],
            _find_site_rule(url)[1] or "neither",
            "extra",
        )
        for url in urls
    ]
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict", "winner"),
        expected,
    )


def test_token_index_preserves_all_matches(spark):
    rng = random.Random(2)

    def generate_string(fragments, max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))

    literals = [
        "ad",
        "Ad",
        "ads",
        "x",
        "7",
        "/",
        "/",
        ".",
        "-",
        "?",
        "=",
        "é",
        "(",
        "\\",
        "$",
    ]
    urls = [
        f"http://{generate_string(['ad', 'x', '.', '-'], 5)}/{generate_string(literals, 7)}"
        for _ in range(400)
    ]
    patterns = {
        rng.choice(["", "", "|", "||"])
        + generate_string(literals, 2)
        + generate_string([*literals, "*", "^"], 3)
        + rng.choice(["", "|"])
        for _ in range(400)
    }
    rules = [
        UrlRule(p, rng.choice([ALLOW, BLOCK]), rng.randint(0, 1), rng.random() < 0.5)
        for p in sorted(patterns)
    ]

    def find_best_match(url):
        matching_rules = sorted(
            (-r.priority, -len(r.pattern), r.action, r.pattern)
            for r in rules
            if _matches(r, url)
        )
        return matching_rules[0][2:] if matching_rules else (ALLOW, None)

    classified_df = classify_urls(
        table(spark, enumerate(urls), PAGE_SCHEMA),
        rule_table(spark, [*rules, UrlRule(None, BLOCK)]),
    )
    assert_rows_equal(
        classified_df.select("url", "verdict", "pattern"),
        [(url, *find_best_match(url)) for url in urls],
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens_df = create_df(
        spark,
        zip([""] * 9 + ["com"] * 9 + ["example"] * 5 + ["de"] * 2),
        "token string",
    )
    expected = {
        "||example.com/de/": "de",
        "||example.com/de": "example",
        "||com/*rare/": "com",
        "ban*er": "",
    }
    rules_df = rule_table(spark, [UrlRule(pattern, BLOCK) for pattern in expected])
    assert_rows_equal(
        index_rules(rules_df, tokens_df).select("pattern", "token"), expected.items()
    )


@pytest.mark.parametrize("rules", [[], default_rules()])
def test_default_rules_block_whole_words_only(spark, rules):
    urls = {
        "http://casino-x.example.com/": BLOCK,
        "http://a.example/spills": ALLOW,
        "http://a.example/x.exe": BLOCK,
    }
    classified_df = classify_urls(
        table(spark, enumerate(urls), PAGE_SCHEMA), rule_table(spark, rules)
    )
    assert_rows_equal(
        classified_df.select("url", "verdict"),
        [(url, verdict if rules else ALLOW) for url, verdict in urls.items()],
    )
    assert classify_urls(
        table(spark, [], PAGE_SCHEMA), rule_table(spark, rules)
    ).isEmpty()


def test_site_rules_take_precedence_over_defaults_on_sample_pages(spark):
    expected = []
    for page in read_rows(sample_dir(), "pages"):
        rule, verdict = _find_site_rule(page["url"])
        default_verdict = (
            BLOCK
            if any(_matches(rule, page["url"]) for rule in default_rules())
            else ALLOW
        )
        expected.append(
            (
                page["page_id"],
                *_split_url(page["url"])[:2],
                rule,
                verdict or default_verdict,
            )
        )
    assert_rows_equal(
        queries.url_verdicts(spark, sample_dir()).drop("pattern"), expected
    )
