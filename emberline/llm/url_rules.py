"""Classify URLs as allowed or blocked using explicit rules, falling back to association rules.

FP-growth finds sets of URL tokens that frequently co-occur with a verdict. Rules are pruned if they
have low support, low confidence or no improvement over a shorter rule, as in Liu et al.,
"Integrating Classification and Association Rule Mining" (1998). An inverted index keys each rule
by its rarest token, so a URL is only checked against rules that it could match.

FP-growth enumerates all 2^n subsets of a URL's n frequent tokens. When n is large, a level-wise
search finds the same rules by extending only the itemsets whose confidence can still improve.
"""

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
)

from emberline.llm.tables import (
    ascii_lower,
    skew_join,
    materialize_with_row_ids,
    text_or_empty,
)
from emberline.operators.relational import (
    aggregate,
    with_columns,
    create_local_table,
    union_all,
)
from emberline.runtime import materialize, get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_RULES_SCHEMA = (
    "tokens array<string>, verdict string, key string, support long, confidence double"
)
_URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tokens are prefixed with their URL component; this prefix distinguishes verdicts from tokens.
_VERDICT_MARKER = "="
# Maximum basket size for FP-growth. Affects only the choice of algorithm, not the resulting rules.
_FP_GROWTH_TOKENS = 10


@dataclass(frozen=True)
class MiningSpec:
    """Support and confidence thresholds for rule mining.

    A rule must hold for at least a ``min_support`` fraction of the distinct labelled URLs, and for
    at least ``min_urls`` of them.
    """

    min_support: float = 0.005
    min_urls: int = 5
    min_confidence: float = 0.95


def parse_urls(pages: DataFrame) -> DataFrame:
    """Add or replace ``host``, ``path`` and the distinct ``tokens`` of each ``url``.

    The host follows the first ``://`` and has A-Z lower-cased; the path runs up to ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. Tokens are the words in the host, path and
    query.
    """
    host, path, query = (
        regexp_extract(text_or_empty("url"), _URL_PARTS_REGEX, n) for n in (1, 2, 3)
    )

    def tokenize(tag: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{tag}:"), word))

    tokens = concat(
        tokenize("host", host), tokenize("path", path), tokenize("query", query)
    )
    return pages.withColumns(
        {"host": ascii_lower(host), "path": path, "tokens": array_distinct(tokens)}
    )


def mine_rules(labelled_urls: DataFrame, spec: MiningSpec = MiningSpec()) -> DataFrame:
    """Mine association rules from rows of ``url`` and ``verdict``.

    Returns ``tokens``, ``verdict``, ``key`` (the rarest token), ``support`` (a URL count) and
    ``confidence``. Verdicts other than allow and block are ignored, and duplicate URLs count once
    per verdict. The result is empty if there are no labels.
    """
    valid_urls = labelled_urls.select("url", "verdict").filter(
        col("verdict").isin(ALLOW, BLOCK)
    )
    examples = parse_urls(valid_urls.distinct()).select("tokens", "verdict")
    examples = materialize_with_row_ids(examples, "labelled-urls")
    n_urls = examples.count()
    min_count = max(spec.min_urls, spec.min_support * n_urls, 1)
    if n_urls < min_count:
        return create_local_table(labelled_urls.sparkSession, [], _RULES_SCHEMA)

    url_tokens = examples.selectExpr("row_id", "explode(tokens) AS token")
    token_counts = aggregate(url_tokens, ["token"], n="count(*)")
    frequent_tokens = materialize(token_counts.filter(col("n") >= min_count))
    baskets = _build_baskets(
        examples, skew_join(url_tokens, frequent_tokens, ["token"], "n")
    )
    (max_basket_size,) = baskets.selectExpr("max(size(present))").first()
    if max_basket_size <= _FP_GROWTH_TOKENS:
        itemsets = _mine_frequent_itemsets(baskets, (min_count - 0.5) / n_urls)
        rules = _prune_redundant_rules(
            materialize(
                _derive_confident_rules(itemsets, min_count, spec.min_confidence)
            )
        )
    else:
        rules = _mine_rules_by_level(baskets, min_count, spec.min_confidence)

    rule_tokens = rules.selectExpr("*", "explode(tokens) AS token").join(
        frequent_tokens, "token"
    )
    keyed_rules = aggregate(
        rule_tokens, rules.columns, key="min(struct(n, token)).token"
    )
    return materialize(
        keyed_rules.select("tokens", "verdict", "key", "support", "confidence")
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame | None = None,
    spec: MiningSpec = MiningSpec(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``verdict`` and the matching rule for each row.

    A row of ``listed_rules`` (``host``, ``path``, ``verdict``) matches URLs on its host or any
    subdomain by path prefix; rules containing a null are ignored. The longest match is applied and
    reported in ``rule``. Unmatched URLs fall back to the match in ``mined_rules`` with the highest
    confidence, then support, reported in ``mined_rule`` and ``confidence``. URLs that match no rule
    are allowed, and ties resolve to block. By default, ``mined_rules`` are mined from the URLs that
    match a listed rule.

    Rows are classified independently, even if they share a ``page_id``. Other columns are ignored.
    """
    urls = materialize_with_row_ids(parse_urls(pages.select("page_id", "url")), "urls")
    urls = materialize(
        urls.join(_match_listed_rules(urls, listed_rules), "row_id", "left")
    )
    if mined_rules is None:
        mined_rules = mine_rules(urls.select("url", "listed.verdict"), spec)

    unmatched = urls.filter("listed IS NULL").selectExpr("row_id", "tokens AS present")
    best_rule = "max(struct(confidence, support, verdict, tokens))"
    predictions = aggregate(
        _match_mined_rules(unmatched, mined_rules), ["row_id"], mined=best_rule
    )
    return urls.join(predictions, "row_id", "left").selectExpr(
        "page_id",
        "host",
        "path",
        "listed.rule",
        f"coalesce(listed.verdict, mined.verdict, '{ALLOW}') AS verdict",
        "array_join(mined.tokens, ' ') AS mined_rule",
        "mined.confidence",
    )


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Find the longest matching rule for each ``row_id`` by joining on host suffixes."""
    rules = listed_rules.select(
        ascii_lower(col("host")).alias("domain"), col("path").alias("prefix"), "verdict"
    ).dropna()
    (max_depth,) = rules.selectExpr(
        r"coalesce(max(size(split(domain, r'\.'))), 1)"
    ).first()
    suffixes = (
        f"transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))"
    )
    probes = urls.selectExpr(
        "row_id", "path", f"explode(array_distinct({suffixes})) AS domain"
    )
    matches = skew_join(probes, rules, ["domain"]).filter("startswith(path, prefix)")
    longest_match = (
        "max(struct(length(domain || prefix), verdict, domain || prefix AS rule))"
    )
    return aggregate(matches, ["row_id"], listed=longest_match)


def _match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to the rules whose ``tokens`` are a subset of its ``present`` tokens."""
    probes = urls.selectExpr("*", "explode(present) AS key")
    candidates = skew_join(probes, rules, ["key"])
    return candidates.filter("forall(tokens, token -> array_contains(present, token))")


def _build_baskets(examples: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Return each example's ``label`` and its frequent tokens (``present``), rarest first."""
    ranked = "sort_array(collect_list(struct(n, token))).token"
    joined = examples.join(
        aggregate(frequent_tokens, ["row_id"], ranked=ranked), "row_id", "left"
    )
    return materialize(
        joined.selectExpr("coalesce(ranked, array()) AS present", "verdict AS label")
    )


def _mine_rules_by_level(
    baskets: DataFrame, min_count: float, min_confidence: float
) -> DataFrame:
    """Mine frequent, confident rules that have higher confidence than all of their parents.

    A parent is the same rule with one token removed. A token raises confidence only if it excludes
    a URL with the opposite verdict. If it excludes none in an itemset, it excludes none in any
    superset, so that itemset is not extended. Infrequent itemsets and those with no
    misclassifications are not extended either.
    """
    baskets = materialize(aggregate(baskets, ["present", "label"], n_urls="count(*)"))

    def score_rules(matches: DataFrame) -> DataFrame:
        support_expr = "sum(if(label = verdict, n_urls, 0))"
        counts = aggregate(
            matches, ["tokens", "verdict"], support=support_expr, n="sum(n_urls)"
        )
        frequent_rules = counts.filter(col("support") >= min_count)
        return with_columns(
            frequent_rules, confidence="support / n", n_wrong="n - support"
        )

    singletons = baskets.selectExpr(
        "*", "explode(transform(present, t -> array(t))) AS tokens"
    )
    verdict_expr = f"explode(array('{ALLOW}', '{BLOCK}')) AS verdict"
    level_rules = materialize(score_rules(singletons.selectExpr("*", verdict_expr)))
    rules_by_level = [level_rules]
    while not (parents := level_rules.filter("n_wrong > 0")).isEmpty():
        matches = _match_mined_rules(
            baskets, parents.selectExpr("tokens", "verdict", "tokens[0] AS key")
        )
        tail = "slice(present, array_position(present, element_at(tokens, -1)) + 1, size(present))"
        extended = matches.selectExpr("*", f"explode({tail}) AS token")
        candidates = score_rules(
            with_columns(extended, tokens="array_append(tokens, token)")
        )
        level_rules = materialize(_filter_refining_rules(candidates, parents))
        rules_by_level.append(level_rules.filter("confidence > inherited"))
    rules = union_all(rules_by_level).filter(col("confidence") >= min_confidence)
    return rules.selectExpr(
        "sort_array(tokens) AS tokens", "verdict", "support", "confidence"
    )


def _filter_refining_rules(rules: DataFrame, parents: DataFrame) -> DataFrame:
    """Keep rules for which every parent is in ``parents`` and misclassifies more URLs.

    Adds the maximum parent confidence as ``inherited``.
    """
    stats = parents.selectExpr(
        "tokens AS parent", "verdict", "struct(n_wrong, confidence) AS old"
    )
    compared = aggregate(
        _explode_parents(rules).join(stats, ["parent", "verdict"]),
        rules.columns,
        n_narrowed="count_if(n_wrong < old.n_wrong)",
        inherited="max(old.confidence)",
    )
    return compared.filter("n_narrowed = size(tokens)").drop("n_narrowed")


def _explode_parents(rules: DataFrame) -> DataFrame:
    """Explode each rule into one row per ``parent`` (its tokens with one removed)."""
    return rules.selectExpr(
        "*", "explode(transform(tokens, t -> array_remove(tokens, t))) AS parent"
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    """Find token and verdict itemsets in at least a ``min_support`` fraction of the baskets."""
    items = baskets.selectExpr(
        f"array_append(present, '{_VERDICT_MARKER}' || label) AS items"
    )
    fp_growth = FPGrowth(
        minSupport=min_support,
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    return materialize(fp_growth.fit(items).freqItemsets)


def _derive_confident_rules(
    itemsets: DataFrame, min_count: float, min_confidence: float
) -> DataFrame:
    """Derive ``tokens`` -> ``verdict`` rules that meet the support and confidence thresholds."""
    is_verdict = f"startswith(item, '{_VERDICT_MARKER}')"
    candidates = itemsets.selectExpr(
        f"sort_array(filter(items, item -> NOT {is_verdict})) AS tokens",
        f"substr(get(filter(items, item -> {is_verdict}), 0), 2) AS verdict",
        "freq",
    )
    # The itemset without a verdict is also frequent, and has the highest count in its partition.
    scored = with_columns(
        candidates, confidence="freq / max(freq) OVER (PARTITION BY tokens)"
    )
    is_rule = expr("verdict IS NOT NULL AND size(tokens) > 0")
    meets_thresholds = (col("freq") >= min_count) & (
        col("confidence") >= min_confidence
    )
    return scored.filter(is_rule & meets_thresholds).withColumnRenamed(
        "freq", "support"
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that have a parent (one token removed) with equal or higher confidence."""
    exploded = _explode_parents(rules)
    parents = rules.selectExpr("tokens AS parent", "verdict", "confidence AS inherited")
    redundant = exploded.join(parents, ["parent", "verdict"]).filter(
        "inherited >= confidence"
    )
    return rules.join(redundant, ["tokens", "verdict"], "left_anti")
