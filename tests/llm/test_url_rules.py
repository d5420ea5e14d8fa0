"""Tests for URL classification and rule mining. All hostnames are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from emberline.llm import queries
from emberline.llm.tables import MAX_HOT_KEYS_SETTING
from emberline.llm.url_rules import MiningSpec, classify_urls, mine_rules, parse_urls
from emberline.operators.relational import create_local_table
from tests.llm.corpus import WORDS, run_reference_sql, write_corpus
from tests.support import assert_same_rows, rows_of

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/1",
    "://",
    "http://com",
    "http://com/",
    "https://WWW.Example.COM/en/1?x=/fr/#y",
    "https://a.www.example.com/en/",
    "https://notexample.com/en/2",
    "https://example.com/EN/2",
    "https://example.com/en",
    "https://example.com:8080/en/3",
    "https://example.com?next=http://a.net/es/",
    "https://É.example.net/es/é\nline",
    "x://a.telecom/fr/",
    f"http://{'a.' * 5000}net/fr/{'/'.join(WORDS)}",
]


def generate_labelled_urls():
    rng = random.Random(10)
    for n in range(400):
        site = rng.choice(["bets", "news", "shop"])
        section = rng.choice(["win", "help", "blog"])
        is_blocked = site == "bets" or (site, section) == ("shop", "win") or n % 97 == 0
        url = f"http://{rng.choice(['m', 'www'])}.{site}.example/{section}/{n}"
        yield url, "block" if is_blocked else "allow"


@pytest.mark.parametrize("urls", [EDGE_CASE_URLS * 2, []], ids=["odd rows", "no pages"])
def test_explicit_rule_verdicts_match_reference_sql(spark, tmp_path, urls):
    pages = [(n % len(EDGE_CASE_URLS) or None, url) for n, url in enumerate(urls)]
    corpus_dir = write_corpus(tmp_path, pages=pages)
    classified_df = queries.url_verdicts(spark, corpus_dir).filter(
        "verdict IN ('allow', 'block')"
    )
    explicit_verdicts_df = classified_df.selectExpr(
        *classified_df.columns[:4], "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(
        explicit_verdicts_df, run_reference_sql(corpus_dir, "listed_url_verdicts")
    )


def test_mined_rules_match_brute_force_and_classify_unlisted_urls(spark, configure):
    configure(MAX_HOT_KEYS_SETTING, 4)
    rows = list(generate_labelled_urls())
    noisy_rows = [rows[0]] * 200 + [(None, "allow"), ("http://bets.example/", None)]
    labelled_df = create_local_table(
        spark, rows + noisy_rows, "url string, verdict string"
    )
    rules_df = mine_rules(labelled_df, MiningSpec(min_support=0.04, min_confidence=0.9))

    distinct_df = labelled_df.distinct().dropna(subset="verdict")
    transactions = [
        (set(row.tokens), row.verdict) for row in parse_urls(distinct_df).collect()
    ]
    vocabulary = sorted(set().union(*(tokens for tokens, _ in transactions)))
    candidate_rules = {}
    for tokens in (
        itemset for n in range(1, 5) for itemset in combinations(vocabulary, n)
    ):
        labels = [
            verdict
            for url_tokens, verdict in transactions
            if url_tokens.issuperset(tokens)
        ]
        for verdict in set(labels):
            if labels.count(verdict) >= max(
                0.04 * len(transactions), 0.9 * len(labels)
            ):
                candidate_rules[tokens, verdict] = labels.count(verdict), labels.count(
                    verdict
                ) / len(labels)
    non_redundant_rules = {
        (tokens, verdict): metrics
        for (tokens, verdict), metrics in candidate_rules.items()
        if all(
            candidate_rules.get((subset, verdict), (0, 0))[1] < metrics[1]
            for subset in combinations(tokens, len(tokens) - 1)
        )
    }
    mined_rules = {
        (tuple(r.tokens), r.verdict): (r.support, r.confidence)
        for r in rules_df.collect()
    }
    assert mined_rules == non_redundant_rules

    urls = [
        "http://bets.test/x",
        "http://shop.test/win",
        "http://shop.test/",
        "http://bets.kept/",
    ]
    pages_df = create_local_table(spark, enumerate(urls), "page_id int, url string")
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS verdict", "3 AS row_id")
    explicit_rules = [
        ("KEPT", "/", "allow"),
        (None, "/", "block"),
        ("test", None, "block"),
    ]
    explicit_rules_df = create_local_table(
        spark, explicit_rules, "host string, path string, verdict string"
    )
    classified_df = classify_urls(pages_df, explicit_rules_df, rules_df)
    assert rows_of(classified_df, "page_id", "rule", "verdict", "mined_rule") == [
        (0, None, "block", "host:bets"),
        (1, None, "block", "host:shop path:win"),
        (2, None, "allow", None),
        (3, "kept/", "allow", None),
    ]


def test_long_shared_path_avoids_combinatorial_explosion(spark):
    rows = [
        (f"http://spam.example/{'/'.join(WORDS[:60])}/{n}", "block") for n in range(20)
    ]
    rows += [(f"http://news.example/{n}", "allow") for n in range(20)]
    rules = mine_rules(
        create_local_table(spark, rows, "url string, verdict string")
    ).collect()
    assert {(len(rule.tokens), rule.support, rule.confidence) for rule in rules} == {
        (1, 20, 1)
    }
    assert {rule.verdict for rule in rules} == {"allow", "block"}


def mine_rules_from_rows(spark, rows, spec):
    rules = mine_rules(
        create_local_table(spark, rows, "url string, verdict string"), spec
    ).collect()
    return {(tuple(r.tokens), r.verdict): (r.support, r.confidence) for r in rules}


def mine_rules_by_brute_force(spark, rows, spec):
    """Mine association rules by counting every non-empty subset of each URL's tokens."""
    urls = parse_urls(
        create_local_table(spark, set(rows), "url string, verdict string")
    ).collect()
    support = Counter(
        (tokens, url.verdict)
        for url in urls
        for n in range(len(url.tokens))
        for tokens in combinations(sorted(url.tokens), n + 1)
    )

    def compute_confidence(tokens, verdict):
        n = support[tokens, "allow"] + support[tokens, "block"]
        return support[tokens, verdict] / max(n, 1)

    return {
        (tokens, verdict): (n, rule_confidence)
        for (tokens, verdict), n in support.items()
        if n >= max(spec.min_urls, spec.min_support * len(urls))
        and (rule_confidence := compute_confidence(tokens, verdict))
        >= spec.min_confidence
        and all(
            compute_confidence(subset, verdict) < rule_confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    }


def test_finds_jointly_predictive_tokens_in_long_urls(spark):
    tracking_params = "&".join(WORDS[:10])
    url_groups = [
        ("shop.example/win", tracking_params, "block", 100),
        ("news.example/blog", tracking_params, "allow", 10),
        ("shop.example/help", "", "allow", 100),
        ("news.example/win", "", "allow", 100),
    ]
    rows = [
        (f"http://{page}/{n}?{query}", verdict)
        for page, query, verdict, n_urls in url_groups
        for n in range(n_urls)
    ]
    mined_rules = mine_rules_from_rows(spark, rows, MiningSpec())
    assert mined_rules[("host:shop", "path:win"), "block"] == (100, 1)
    assert mined_rules == mine_rules_by_brute_force(spark, rows, MiningSpec())


@pytest.mark.parametrize("n_words", [7, 11], ids=["short urls", "long urls"])
def test_multi_token_rules_match_brute_force(spark, n_words):
    rng = random.Random(11)
    rows = []
    spec = MiningSpec(min_support=0.085, min_confidence=0.8)
    for n in range(150):
        words = rng.sample(WORDS[: n_words + 3], n_words)
        is_blocked = set(WORDS[:4]) <= set(words) or n % 29 == 0
        rows.append(
            (
                f"http://example/{n}?{'&'.join(words)}",
                "block" if is_blocked else "allow",
            )
        )
    expected = mine_rules_by_brute_force(spark, rows, spec)
    assert max(len(tokens) for tokens, _ in expected) >= 4
    assert mine_rules_from_rows(spark, rows, spec) == expected
