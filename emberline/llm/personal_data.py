"""Detect personal data (PII) by bootstrapping from entities with a recognizable format.

Validated e-mail addresses, IP addresses, card numbers and phone numbers are the *seeds*. The words
around each identifier-like string form its context *patterns*. In the bipartite graph of patterns
and strings, a pattern's confidence is the mean trust score of its strings, and a string's trust
score is the confidence of its best accepted pattern. Each iteration can thus accept patterns that
never occur with a seed, and use them to discover more identifiers. See Agichtein and Gravano,
"Snowball" (2000). Some identifier types never share a context with a seed, so patterns with an
explicit label, such as ``passport: <>``, are accepted from the start.

Only built-in functions are used. The texts are scanned once; later steps operate only on mentions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from emberline.functions.text import select_option, sql_literal, sql_literals
from emberline.llm.tables import (
    nest_rows,
    skew_join,
    materialize_with_row_ids,
    select_texts,
    unnest_with_text,
)
from emberline.operators.relational import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
)
from emberline.runtime import materialize

DISCOVERED_KIND = "identifier"

# Possessive quantifiers and lookbehinds do not change what these regexes match, but keep matching
# linear and avoid stack overflows on long runs.
SEED_REGEXES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*SEED_REGEXES, DISCOVERED_KIND)

# Six or more letters, digits or separators, including a digit, @ or _. Excludes dates and decimals.
IDENTIFIER_REGEX = (
    r"(?<![\p{L}\w.@/-])(?=[\p{L}./-]*+[0-9@_])"
    r"(?!(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}|\d++\.\d++)\.?(?![\p{L}\w.@/-]))"
    r"[\p{L}\w@][\p{L}\w.@/-]{4,}[\p{L}\w]"
)

# Field labels for personal identifiers and credentials in forms and configuration files.
CONTEXT_KEYWORDS = (
    "account",
    "api key",
    "iban",
    "passport",
    "password",
    "secret",
    "ssn",
    "token",
    "username",
)

_CONTEXT_CHARS = 48
_BLOCK_CHARS = 256
_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERMS = (
    f"transform(regexp_extract_all(reverse({_DIGITS}), '.', 0),"
    " (d, i) -> if(i % 2 = 0, int(d), int(d) * 2 % 10 + int(d) DIV 5))"
)
# A match of valid length that fails validation is a negative example. A match of any other length
# is dropped, since it is no evidence either way.
_LENGTH_CHECKS = {
    "card": f"length({_DIGITS}) BETWEEN 13 AND 19",
    "phone": f"length({_DIGITS}) BETWEEN 9 AND 15",
}
_VALIDITY_CHECKS = {
    "ip": r"forall(split(value, r'\.'), part -> double(part) <= 255)",
    "card": f"aggregate({_LUHN_TERMS}, 0L, (total, term) -> total + term) % 10 = 0",
    DISCOVERED_KIND: "NULL",
}


@dataclass(frozen=True)
class Bootstrap:
    """Parameters that control how trust scores propagate from the seeds.

    A pattern's confidence is the sum of its distinct strings' trust scores, divided by their count
    plus the smoothing term ``doubt``. Patterns scoring at least ``min_confidence`` are accepted.
    A discovered identifier is at most ``hops`` patterns from a seed, which limits semantic drift.

    ``candidate_form`` is the Java regex for candidate strings and must not match the empty string.
    ``candidate_mark`` is a cheaper prefilter: texts that do not match it skip the candidate search.
    A pattern has confidence 1 if its placeholder directly follows one of the keywords in ``cues``
    and a colon or equals sign.
    """

    hops: int = 3
    min_confidence: float = 0.7
    doubt: float = 2.0
    candidate_form: str = IDENTIFIER_REGEX
    candidate_mark: str = "[0-9@_]"
    cues: tuple[str, ...] = CONTEXT_KEYWORDS

    def __post_init__(self):
        if self.hops < 1 or self.doubt < 0 or not 0 < self.min_confidence <= 1:
            raise ValueError("Need hops >= 1, doubt >= 0 and min_confidence in (0, 1].")


def find_personal_data(
    docs: DataFrame, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Return ``doc_id``, the text hash ``text_key`` and the personal data ``spans`` for each row.

    Spans are sorted by ``KINDS`` order, then by start. Each has a ``kind``, a ``start`` and
    exclusive ``end`` in code points, a ``confidence`` and, for discovered identifiers, the best
    supporting ``pattern`` (ties go to the lexicographically greatest). Seeds are leftmost,
    non-overlapping matches within a kind, but different kinds may overlap. A discovered string is
    reported wherever it occurs outside a seed or negative example.

    Null and empty texts have no spans. Each input row yields one output row, regardless of its
    ``doc_id``. Duplicate texts add no evidence. Other columns are ignored.
    """
    scanned = materialize_with_row_ids(
        _scan_matches(select_texts(docs), bootstrap), "matches"
    )
    mentions = materialize(_extract_mentions(scanned))
    discovered = _discover_identifiers(_build_pattern_edges(mentions), bootstrap)

    span_cols = ["row_id", "kind", "start", "end"]
    seeds = mentions.filter("is_seed").selectExpr(
        *span_cols, "1D AS trust", "string(NULL) AS pattern"
    )
    candidates = mentions.filter("is_seed IS NULL").select(*span_cols, "instance")
    discovered_spans = skew_join(candidates, discovered, ["instance"]).select(
        seeds.columns
    )
    span_expr = "struct(kind, start, end, trust AS confidence, pattern)"
    sortable_span = f"struct(array_position(array({sql_literals(KINDS)}), kind), {span_expr} AS span)"
    spans = aggregate(
        seeds.unionByName(discovered_spans),
        ["row_id"],
        spans=f"sort_array(collect_list({sortable_span})).span",
    )
    df = scanned.select("row_id", "doc_id", "text_key").join(spans, "row_id", "left")
    return df.selectExpr("doc_id", "text_key", "coalesce(spans, array()) AS spans")


def redact_personal_data(
    docs: DataFrame, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Replace each personal data span in ``text`` with a tag for its kind, such as ``<EMAIL>``.

    All rows and columns are preserved. Overlapping spans are merged and take the kind of the first.
    ``n_chars``, if present, is recomputed when the text changes.
    """
    detections = find_personal_data(docs, bootstrap).filter("size(spans) > 0")
    join_condition = expr(
        "bigint(doc.doc_id) <=> doc_id AND xxhash64(doc.text) = text_key"
    )
    df = nest_rows(docs).join(
        detections.dropDuplicates(["doc_id", "text_key"]), join_condition, "left"
    )
    blocks_expr = f"regexp_extract_all(doc.text, '(?s).{{1,{_BLOCK_CHARS}}}', 0)"
    df = with_columns_evaluated_once(
        df,
        blocks=f"if(spans IS NULL, NULL, {blocks_expr})",
        starts="sort_array(transform(spans, s -> struct(s.start AS start, s.end, s.kind AS kind)))",
        ends="array_prepend(sort_array(spans.end), 0L)",
    )
    # Starts and ends are sorted independently, so span i overlaps no earlier span if i spans have
    # ended by its start.
    segment = (
        f"{_substring_from_blocks('ends[i]', 's.start')} || '<' || upper(s.kind) || '>'"
    )
    body = f"array_join(transform(starts, (s, i) -> if(s.start < ends[i], '', {segment})), '')"
    suffix = _substring_from_blocks("element_at(ends, -1)", "length(doc.text)")
    return unnest_with_text(
        df, expr(f"if(blocks IS NULL, doc.text, {body} || {suffix})")
    )


def _substring_from_blocks(start: str, end: str) -> str:
    """Build SQL for a substring from ``blocks``; plain ``substr`` would scan all preceding text."""
    block_indices = f"sequence({start} DIV {_BLOCK_CHARS}, {end} DIV {_BLOCK_CHARS})"
    joined_blocks = (
        f"array_join(transform({block_indices}, n -> get(blocks, int(n))), '')"
    )
    return f"substr({joined_blocks}, int({start} % {_BLOCK_CHARS}) + 1, int({end} - {start}))"


def _scan_matches(docs: DataFrame, bootstrap: Bootstrap) -> DataFrame:
    """Extract each row's ``matches`` of every kind, with their context and preceding gap length."""
    regexes = {**SEED_REGEXES, DISCOVERED_KIND: bootstrap.candidate_form}
    candidate_prefilter = f"text RLIKE {sql_literal(bootstrap.candidate_mark)}"
    prefilters = {"email": "contains(text, '@')", DISCOVERED_KIND: candidate_prefilter}
    df = with_columns_evaluated_once(docs, has_digit="text RLIKE '[0-9]'")
    value_exprs, gap_exprs, match_exprs = {}, {}, []
    for kind, regex in regexes.items():
        extracted = f"regexp_extract_all(text, {sql_literal(regex)}, 0)"
        value_exprs[kind] = (
            f"if({prefilters.get(kind, 'has_digit')}, {extracted}, array())"
        )
        gap_exprs[f"{kind}_gaps"] = (
            f"if(size({kind}) > 0, split(text, {sql_literal(regex)}), NULL)"
        )
        # Include the previous match in the context, since a label such as API_KEY is itself a match.
        left_context = f"concat_ws('', get({kind}, i - 1), substr({kind}_gaps[i], -{_CONTEXT_CHARS}))"
        match_exprs.append(f"""transform({kind}, (value, i) -> struct(
                '{kind}' AS kind, i AS serial, value AS value, length({kind}_gaps[i]) AS gap,
                substr({left_context}, -{_CONTEXT_CHARS}) AS before,
                substr({kind}_gaps[i + 1], 1, {_CONTEXT_CHARS}) AS after))""")
    df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, **value_exprs), **gap_exprs
    )
    return df.selectExpr(
        "doc_id",
        "xxhash64(text) AS text_key",
        f"concat({', '.join(match_exprs)}) AS matches",
    )


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Explode matches into mentions with start and end offsets.

    ``is_seed`` is true for seeds, false for negative examples and null for candidates.
    """
    matches = scanned.selectExpr("row_id", "inline(matches)").repartition("row_id")
    end_expr = (
        "sum(gap + length(value)) OVER (PARTITION BY row_id, kind ORDER BY serial)"
    )
    length_filtered = with_columns(matches, end=end_expr).filter(
        select_option("kind", _LENGTH_CHECKS, "true")
    )
    labelled = with_columns(
        length_filtered,
        start="end - length(value)",
        is_seed=select_option("kind", _VALIDITY_CHECKS, "true"),
    )

    def aggregate_labelled_offsets(agg_func: str, column: str, order: str) -> str:
        window_spec = f"PARTITION BY row_id ORDER BY start {order}"
        return f"{agg_func}(if(is_seed IS NULL, NULL, {column})) OVER ({window_spec})"

    overlaps = f"{aggregate_labelled_offsets('max', 'end', 'ASC')} > start OR {aggregate_labelled_offsets('min', 'start', 'DESC')} < end"
    mentions = with_columns(labelled, overlaps=overlaps).filter(
        "is_seed IS NOT NULL OR overlaps IS NOT TRUE"
    )
    return with_columns(mentions, instance="xxhash64(value)").drop(
        "serial", "value", "gap", "overlaps"
    )


def _build_pattern_edges(mentions: DataFrame) -> DataFrame:
    """Return distinct (``pattern``, ``instance``) edges, with ``<>`` as the value placeholder."""

    def extract_context(column: str, regex: str) -> str:
        normalized = rf"regexp_replace(lower({column}), r'\s+', ' ')"
        return f"nullif(regexp_extract({normalized}, {sql_literal(regex)}, 0), '')"

    contexts = with_columns_evaluated_once(
        mentions,
        one_before=extract_context("before", r"\p{L}++\P{L}*+\z"),
        two_before=extract_context("before", r"\p{L}++\P{L}++\p{L}++\P{L}*+\z"),
        one_after=extract_context("after", r"^\P{L}*+\p{L}++"),
    )
    patterns = "one_before || '<>', two_before || '<>', '<>' || one_after, one_before || '<>' || one_after"
    edges = contexts.selectExpr(
        "instance", "is_seed", f"explode(array({patterns})) AS pattern"
    )
    edges = edges.filter("pattern IS NOT NULL")
    return materialize(
        aggregate(edges, ["pattern", "instance"], is_seed="max(is_seed)")
    )


def _has_context_keyword(keywords: tuple[str, ...]) -> str:
    """Build a SQL predicate that checks whether a keyword labels the placeholder in ``pattern``.

    The words of a keyword may be separated by a space, an underscore, a hyphen or nothing.
    """
    alternatives = "|".join(
        "[ _-]?".join(map(re.escape, keyword.lower().split())) for keyword in keywords
    )
    label_regex = rf"""(?<!\p{{L}})(?:{alternatives})["']? ?[:=] ?["']?<>"""
    return f"pattern RLIKE {sql_literal(label_regex)}" if keywords else "false"


def _discover_identifiers(edges: DataFrame, bootstrap: Bootstrap) -> DataFrame:
    """Return the ``trust`` score and best ``pattern`` of each accepted candidate ``instance``."""
    counts = aggregate(
        edges,
        ["pattern"],
        n_instances="count(*)",
        n_seeds="count_if(is_seed)",
        n_candidates="count_if(is_seed IS NULL)",
    )
    # Prune patterns that have no candidates or are too rare to reach the threshold after smoothing.
    denominator = f"(n_instances + {sql_literal(float(bootstrap.doubt))})"
    threshold = sql_literal(float(bootstrap.min_confidence))
    is_eligible = (
        f"n_candidates > 0 AND (is_cued OR n_instances / {denominator} >= {threshold})"
    )
    patterns = materialize(
        with_columns(counts, is_cued=_has_context_keyword(bootstrap.cues)).filter(
            is_eligible
        )
    )
    candidate_edges = skew_join(
        edges.filter("is_seed IS NULL"), patterns, ["pattern"], "n_candidates"
    )
    candidate_edges = materialize(candidate_edges.select("pattern", "instance"))

    def score_instances(pattern_stats: DataFrame) -> DataFrame:
        confidence = f"(n_seeds + coalesce(earned, 0)) / {denominator}"
        scored = with_columns(pattern_stats, trust=f"if(is_cued, 1D, {confidence})")
        accepted = scored.filter(f"trust >= {threshold}").select(
            "pattern", "trust", "n_candidates"
        )
        accepted_edges = skew_join(
            candidate_edges, accepted, ["pattern"], "n_candidates"
        )
        best_patterns = aggregate(
            accepted_edges, ["instance"], best="max(struct(trust, pattern))"
        )
        return best_patterns.select("instance", "best.*")

    instance_scores = score_instances(patterns.withColumn("earned", lit(0)))
    for _ in range(bootstrap.hops - 1):
        scored_edges = skew_join(
            candidate_edges, instance_scores.drop("pattern"), ["instance"]
        )
        # Decimal sums are order-independent, which keeps the threshold check deterministic.
        trust_sums = aggregate(
            scored_edges, ["pattern"], earned="sum(cast(trust AS decimal(8, 6)))"
        )
        instance_scores = score_instances(patterns.join(trust_sums, "pattern", "left"))
    return instance_scores
