"""URL filtering with pattern rules that are indexed by their rarest literal token.

A pattern is matched against a URL's concatenated host, path and query, without scheme and fragment. Patterns use
ad-block filter list syntax:

* ``||`` at the start: anchors to the start of the host or of any of its parent domains;
* ``|`` at the start or end: anchors to the start or end of the string;
* ``*``: matches any characters;
* ``^``: matches any character other than an ASCII letter or digit, or either end of the string.

Tokens are maximal runs of ASCII letters and digits. A matching URL contains all of the pattern's whole tokens, so it is
enough to index a rule by one of them. Choosing the token that occurs in the fewest URLs minimizes the candidates.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.expressions import literal
from starloom.llm.rows import ascii_lower, flatten_row
from starloom.llm.scratch import Checkpoint
from starloom.operators.frames import create_metadata_df, to_aliased_columns
from starloom.operators.skew import lookup

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = (
    "pattern string, action string, priority int, match_case boolean, name string"
)

# Keywords for site categories that are usually excluded from training data.
UNWANTED_WORDS = {
    "gambling": "baccarat bets betting blackjack bookmaker casino casinos jackpot poker roulette sportsbook",
    "pharmacy spam": "cialis kamagra levitra pills viagra",
    "adult": "camgirls escorts hentai porn porno xxx",
    "piracy": "keygen nulled warez",
}
# URLs that serve forms, listings or technical resources rather than prose.
NON_CONTENT_PATTERNS = [
    "/wp-admin/",
    "/wp-login.php^",
    "/cdn-cgi/",
    "/checkout/*^step=",
    "?*^replytocom=",
    "?replytocom=",
    "^add-to-cart=",
    "^phpsessid=",
    "^jsessionid=",
    "/sitemap*.xml|",
    ".exe|",
    ".apk|",
    ".torrent|",
]


class UrlRule(NamedTuple):
    """A URL filter rule. If several match, the highest ``priority`` wins, then the longest pattern, then 'allow'."""

    pattern: str
    action: str
    priority: int = 0
    match_case: bool = False
    name: str | None = None


def site_rule(action: str, host: str, path: str = "/") -> UrlRule:
    """Build a rule for a ``path`` prefix on a host and its subdomains. It takes precedence over plain patterns."""
    return UrlRule(
        f"||{host}{path}", action, priority=1, match_case=True, name=f"{host}{path}"
    )


def default_rules() -> list[UrlRule]:
    """Return rules that block unwanted site categories and non-content pages."""
    keyword_patterns = [
        f"^{word}^" for keywords in UNWANTED_WORDS.values() for word in keywords.split()
    ]
    return [
        UrlRule(pattern, BLOCK) for pattern in keyword_patterns + NON_CONTENT_PATTERNS
    ]


def rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Create a DataFrame from handwritten rules. For long lists, prefer reading files with the ``RULE_COLUMNS``."""
    return create_metadata_df(spark, [rule._asdict() for rule in rules], RULE_COLUMNS)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, and the best matching ``rule``'s name, ``verdict`` and ``pattern``.

    The host follows the first '://' and is ASCII-lowercased; the path ends at '?' or '#'. Both are empty if the URL is
    null or has no '://'. If no rule matches, the verdict is ``default`` and the name and pattern are null. Rules with a
    null pattern or action are ignored, and duplicate rules have no effect. URLs are never truncated. All rows are kept,
    including duplicates, and empty input gives empty output. Input columns with the same name as an output are replaced.
    """
    match_targets = pages.selectExpr(f"{_MATCH_TARGET} AS subject")
    tokens = match_targets.selectExpr(
        "subject", f"explode({_extract_tokens('subject', _URL_TOKEN)}) AS token"
    )
    candidates = lookup(
        tokens, Checkpoint(index_rules(rules, tokens)).rows, ["token"], "inner"
    )
    best_match_expr = (
        "min(struct(-coalesce(priority, 0), -length(pattern), action, pattern, name))"
    )
    best_matches = (
        candidates.filter("subject RLIKE regex")
        .groupBy("subject")
        .agg(*to_aliased_columns(winner=best_match_expr))
    )

    parsed = pages.selectExpr(
        "struct(*) AS row",
        f"{_HOST} AS host",
        f"{_PATH} AS path",
        f"{_MATCH_TARGET} AS subject",
    )
    return flatten_row(
        lookup(parsed, best_matches, ["subject"]),
        host="host",
        path="path",
        rule="winner.name",
        verdict=f"coalesce(winner.action, {literal(default)})",
        pattern="winner.pattern",
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and index ``token``: whichever of its tokens is rarest in ``url_tokens``.

    Every URL and every rule also has the empty token, which is the fallback for rules without a whole token.
    """
    rule_tokens = (
        rules.select(*UrlRule._fields)
        .dropna(subset=["pattern", "action"])
        .selectExpr(
            "*", f"explode({_extract_tokens('pattern', _WHOLE_TOKEN)}) AS token"
        )
    )
    return (
        lookup(rule_tokens, url_tokens.groupBy("token").count(), ["token"])
        .groupBy(*UrlRule._fields)
        .agg(
            *to_aliased_columns(
                token="min(struct(coalesce(count, 0), -length(token), token)).token"
            )
        )
        .selectExpr("*", f"{_add_regex_flags('pattern')} AS regex")
    )


def _extract_url_part(regex: str) -> str:
    return f"regexp_extract(coalesce(url, ''), {literal(regex)}, 1)"


_HOST = ascii_lower(_extract_url_part("://([^/?#]*)"))
_PATH = _extract_url_part("://[^/?#]*([^?#]*)")
_MATCH_TARGET = f"concat({_HOST}, {_extract_url_part('://[^/?#]*([^#]*)')})"

_URL_TOKEN = "[A-Za-z0-9]+"
# A run next to a wildcard or an unanchored end of the pattern may be only part of a URL token.
_WHOLE_TOKEN = "(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"

# Applied in order. The first step escapes all punctuation; the rest translate the escaped operators to regex.
_REGEX_REPLACEMENTS = [
    (r"\p{Punct}", r"\\$0"),
    (r"(?:\\\*)+", ".*"),
    (r"\\\^", r"(?:[^A-Za-z0-9]|\\A|\\z)"),
    (r"\A\\\|\\\|", r"\\A(?:[^/?]*[.])?"),
    (r"\A\\\|", r"\\A"),
    (r"\\\|\z", r"\\z"),
]


def _extract_tokens(text: str, regex: str) -> str:
    return f"array_union(transform(regexp_extract_all({text}, {literal(regex)}, 0), run -> lower(run)), array(''))"


def _add_regex_flags(pattern: str) -> str:
    for regex, replacement in _REGEX_REPLACEMENTS:
        pattern = f"regexp_replace({pattern}, {literal(regex)}, {literal(replacement)})"
    return f"concat(if(match_case, '(?s)', '(?si)'), {pattern})"
