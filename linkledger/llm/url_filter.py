"""Allow or block URLs with pattern rules, using only built-in Spark functions.

A pattern is a substring to match in a URL's host, path and query, with the following special syntax:

* leading ``||``: anchors to the start of the host or of one of its parent domains.
* trailing ``|``: anchors to the end of the address.
* ``*``: matches any text.
* ``^``: matches any position that is not inside a token (a run of ASCII letters and digits).

Each rule is indexed by one token that every matching URL must contain, choosing the rarest in the input URLs.
An equi-join on a URL's tokens finds its candidate rules, and only their regular expressions are evaluated. Rules
are stored in a DataFrame, so this scales to millions of them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.functions.naming import unique_column_name
from linkledger.llm.columns import make_struct, text_or_empty
from linkledger.llm.urls import extract_address, extract_host, extract_path
from linkledger.operators.joins import salted_join, skew_join, split_by_keys
from linkledger.operators.ranking import keep_first
from linkledger.operators.scratch import materialize

ALLOW, BLOCK = "allow", "block"
SITE = "site"

# Blocklist: patterns for pages to exclude from training data, by category.
BLOCKED_PATTERNS = {
    "gambling": (
        "^casino^",
        "^casinos^",
        "^bets^",
        "^betting^",
        "^sportsbook^",
        "^jackpot^",
        "^online^*^poker^",
    ),
    "adult": (
        "^porn^",
        "^porno^",
        "^xxx^",
        "^escorts^",
        "^camgirls^",
        "||adult^",
        "/adult/",
    ),
    "pharmacy": ("^viagra^", "^cialis^", "^cheap^*^pills^", "^no-prescription^"),
    "advertising": (
        "||ads^",
        "||adserver^",
        "||tracker.",
        "/ads/",
        "/banners/",
        "/pagead/",
        "/click?*^affiliate^",
    ),
    "spam": (
        "||spam^",
        "^link-farm^",
        "^buy^*^backlinks^",
        "^payday^*^loans^",
        "^replica^*^watches^",
    ),
    "piracy": ("^warez^", "^keygen^", "^torrents^", ".torrent|"),
    "binary": (".exe|", ".apk|", ".dmg|", ".iso|", ".msi|", ".rar|"),
    "account": (
        "/login^",
        "/signin^",
        "/logout^",
        "/wp-admin/",
        "/cart|",
        "/checkout/",
        "^add-to-cart=",
    ),
    "session": ("^phpsessid=", ";jsessionid=", "^replytocom="),
}

# Allowlist: reference sites that cover these topics and are exempt from the blocklist.
ALLOWED_PATTERNS = {
    "knowledge": (
        "||wikipedia.org/wiki/",
        "||wiktionary.org/wiki/",
        "||arxiv.org/abs/",
        "||nih.gov/",
    )
}

_RULE_COLUMNS = ["rule", "category", "pattern", "match_case", "verdict", "priority"]
_SITE_PRIORITY = 1000
_CATCH_ALL_TOKEN = ""


def standard_rules(spark: SparkSession) -> DataFrame:
    """Build ASCII case-insensitive rules from ``BLOCKED_PATTERNS`` and the higher-priority ``ALLOWED_PATTERNS``."""
    rule_sets = ((BLOCKED_PATTERNS, BLOCK, 0), (ALLOWED_PATTERNS, ALLOW, 1))
    return _build_rules_df(
        spark,
        [
            (pattern, category, pattern, False, verdict, priority)
            for categories, verdict, priority in rule_sets
            for category, patterns in categories.items()
            for pattern in patterns
        ],
    )


def site_rules(spark: SparkSession, verdicts: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules from pairs such as ``("block", "example.org/es/")``, for a host, its subdomains and a path prefix.

    They outrank the standard rules, and the longest of them wins.
    """
    rules = [
        (site, SITE, f"||{site}", True, verdict, _SITE_PRIORITY + len(site))
        for verdict, site in verdicts
    ]
    return _build_rules_df(spark, rules)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matched ``rule``, its ``category`` and the ``verdict``.

    The highest-priority matching rule applies. Ties favour block over allow, then the rule whose name sorts last.
    If no rule matches, rule and category are null and the verdict is ``default``. A null or malformed URL is
    treated as an empty address. Rows may be shuffled, so drop unneeded wide columns first.

    Args:
        rules: has the columns ``rule``, ``category``, ``pattern``, ``match_case``, ``verdict`` and ``priority``.
            Rules without a pattern or a verdict are ignored, and a null priority ranks lowest.
    """
    address_col = unique_column_name("address", pages)
    decision_col = unique_column_name("decision", pages)
    url = text_or_empty("url")
    addresses = materialize(
        pages.select(extract_address(url).alias("address")).distinct()
    )
    token_array = F.array_append(
        _extract_tokens(F.col("address"), "[A-Za-z0-9]+"), _CATCH_ALL_TOKEN
    )
    # Exploding a plain column stays within whole-stage codegen, which avoids copying the address for every token.
    url_tokens = addresses.withColumn("token", token_array).withColumn(
        "token", F.explode_outer("token")
    )
    rule_index = materialize(index_rules(rules, url_tokens))
    candidates = salted_join(
        split_by_keys(url_tokens, rule_index.select("token"))[0], rule_index, ["token"]
    )
    decisions = (
        candidates.filter(F.regexp_like("address", "regex"))
        .groupBy(F.col("address").alias(address_col))
        .agg(
            F.max(F.struct("priority", "verdict", "rule", "category")).alias(
                decision_col
            )
        )
    )
    classified = salted_join(
        pages.withColumn(address_col, extract_address(url)),
        decisions,
        [address_col],
        "left",
    )
    columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": F.col(decision_col).rule,
        "category": F.col(decision_col).category,
        "verdict": F.coalesce(F.col(decision_col).verdict, F.lit(default)),
    }
    return classified.withColumns(columns).drop(address_col, decision_col)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex`` and its least frequent ``token`` in ``url_tokens``.

    An alphanumeric run at an unanchored end of a pattern or next to a ``*`` is skipped, as it may be part of a
    longer token. A rule with no complete token is indexed by the empty catch-all token, which every URL has.
    """
    complete_tokens = _extract_tokens(
        F.col("pattern"), "(?<=[^A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
    )
    rule_tokens = (
        rules.filter("pattern != '' AND verdict IS NOT NULL")
        .select(*_RULE_COLUMNS, F.explode_outer(complete_tokens).alias("token"))
        .fillna({"token": _CATCH_ALL_TOKEN})
    )
    frequencies = (
        split_by_keys(url_tokens, rule_tokens.select("token"))[0]
        .groupBy("token")
        .count()
    )
    rarest_first = [F.asc_nulls_first("count"), F.length("token").desc(), "token"]
    indexed = keep_first(
        skew_join(rule_tokens, frequencies, ["token"], "left"),
        _RULE_COLUMNS,
        rarest_first,
    )
    return indexed.select(
        *_RULE_COLUMNS,
        "token",
        _pattern_to_regex(F.col("pattern"), F.col("match_case")).alias("regex"),
    )


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(text, F.lit(pattern), 0), lambda token: F.lower(token)
        )
    )


def _pattern_to_regex(pattern: Column, match_case: Column) -> Column:
    """Convert a pattern to a regex, using atomic groups between wildcards to avoid catastrophic backtracking."""
    body = F.regexp_replace(
        F.regexp_replace(pattern, r"^\|\||\|\z", ""), r"[\p{Punct}&&[^*^]]", r"\\$0"
    )
    body = F.replace(body, F.lit("^"), F.lit("(?>(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"))
    return F.concat(
        F.when(match_case, "(?s)").otherwise("(?si)"),
        F.when(pattern.startswith("||"), r"^(?>(?:[^/?#]*?\.)??").otherwise("^(?>.*?"),
        F.replace(body, F.lit("*"), F.lit(")(?>.*?")),
        F.when(pattern.endswith("|"), r"\z)").otherwise(")"),
    )


def _build_rules_df(spark: SparkSession, rules: list[tuple]) -> DataFrame:
    rows = F.array(
        *(make_struct(**dict(zip(_RULE_COLUMNS, map(F.lit, rule)))) for rule in rules)
    )
    schema = "rule string, category string, pattern string, match_case boolean, verdict string, priority int"
    return spark.range(1, numPartitions=1).select(
        F.inline(rows.cast(f"array<struct<{schema}>>"))
    )
