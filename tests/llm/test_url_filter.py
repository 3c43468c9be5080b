"""Test the token index against brute-force matching of every rule to every URL. All URLs are synthetic."""

import random
import re

from linkledger.llm.queries import url_verdicts
from linkledger.llm.url_filter import (
    index_rules,
    classify_urls,
    site_rules,
    standard_rules,
)
from tests.llm.corpus import write_data_dir, documents, collect_sorted


def pages(spark, urls, ids=None, **columns):
    return documents(spark, urls, ids, **columns).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def make_rules_df(spark, rules):
    df = spark.createDataFrame(
        rules, "pattern STRING, verdict STRING, priority INT"
    ).coalesce(1)
    return df.selectExpr(
        "*", "pattern AS rule", "'test' AS category", "false AS match_case"
    )


def matches_pattern(pattern, address):
    wildcards = {"*": ".*", "^": "(?:(?<![a-z0-9])|(?![a-z0-9]))"}
    body = "".join(
        wildcards.get(char, re.escape(char))
        for char in pattern.removeprefix("||").removesuffix("|")
    )
    start = r"^([^/?]*\.)?" * pattern.startswith("||")
    end = r"\Z" * pattern.endswith("|")
    return re.search(start + body + end, address, re.IGNORECASE | re.ASCII)


def test_longest_matching_site_rule_takes_precedence_over_patterns(
    spark, tmp_path, capsys
):
    cases = {
        "https://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://a.net/b.com/de/?http://c.com/de/": (
            "a.net",
            "/b.com/de/",
            None,
            "allow",
        ),
        "://É\n.COM/de/\n": ("É\n.com", "/de/\n", "com/de/", "block"),
        "http://casino-x.com/fr/": ("casino-x.com", "/fr/", "com/fr/", "allow"),
        "http://casino-x.com/en/": ("casino-x.com", "/en/", None, "block"),
        "http://alphabets.com/": ("alphabets.com", "/", None, "allow"),
        f"http://a.com/de/?{'cheap-' * 100_000}": ("a.com", "/de/", "com/de/", "block"),
        **dict.fromkeys([None, "", "example.org/es/"], ("", "", None, "allow")),
    }
    classified_df = url_verdicts(
        spark, write_data_dir(tmp_path, pages=pages(spark, list(cases)))
    )
    assert [row[1:5] for row in collect_sorted(classified_df, "page_id")] == list(
        cases.values()
    )
    classified_df.explain()
    assert not re.search(
        "Python|Arrow|ExistingRDD|NestedLoop|Cartesian", capsys.readouterr().out
    )


def test_random_patterns_match_brute_force_without_broadcast_joins(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)

    def random_text(count, *extra_chars):
        return "".join(
            rng.choices(
                ["a", "b", "Ab", "7", ".", "/", "-", "?", "(", "\\", "é", *extra_chars],
                k=count,
            )
        )

    patterns = {
        rng.choice(["", "||"])
        + random_text(rng.randint(3, 6), *"*^^")
        + rng.choice(["", "|"])
        for _ in range(300)
    }
    rules = [
        (pattern, rng.choice(["allow", "block"]), rng.randrange(3))
        for pattern in sorted(patterns)
    ]
    addresses = [f"{random_text(4).lower()}/{random_text(8)}" for _ in range(300)]
    classified_df = classify_urls(
        pages(spark, [f"x://{addr}" for addr in addresses]),
        make_rules_df(spark, [*rules, (None,) * 3]),
    )
    for row, address in zip(
        collect_sorted(classified_df, "page_id"), addresses, strict=True
    ):
        best_match = max(
            (rule[::-1] for rule in rules if matches_pattern(rule[0], address)),
            default=(0, "allow", None),
        )
        assert (row.verdict, row.rule) == best_match[1:]


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    rules_df = make_rules_df(
        spark,
        [
            (pattern, "block", 0)
            for pattern in ("||shop.com/x/", "rare.com/*unseen", "open")
        ],
    )
    tokens_df = spark.sql(
        "SELECT explode(array('com', 'com', 'com', 'shop', 'shop', 'x')) AS token"
    )
    index = dict(index_rules(rules_df, tokens_df).select("rule", "token").collect())
    assert index == {"||shop.com/x/": "x", "rare.com/*unseen": "com", "open": ""}


def test_handles_duplicate_rows_column_name_collisions_and_empty_tables(spark):
    pages_df = pages(
        spark,
        ["http://ads.a.net/"] * 2,
        [None, None],
        verdict="old",
        token="mine",
        _address="mine",
    )
    classified_df = classify_urls(pages_df, standard_rules(spark)).select(
        "page_id", "verdict", "token", "_address"
    )
    assert classified_df.collect() == [(None, "block", "mine", "mine")] * 2
    assert classify_urls(pages_df.limit(0), site_rules(spark, [])).collect() == []
