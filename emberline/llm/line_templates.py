"""Drop the lines whose template recurs across documents, with built-in functions only.

Lines are parsed by a tree of fixed depth, as in He et al., "Drain: An Online Log Parsing Approach
with Fixed Depth Tree" (2017). Tokens with a digit are masked; the number of tokens and the leading
tokens then lead to a leaf. Drain merges the lines of a leaf one at a time, so its result depends
on their order. Here the leaf's distinct lines are counted per position and value instead. A line
keeps as constants its most widely shared tokens, just enough to make up ``similarity`` of its
length, and all tokens that are shared as widely. The others are variable.

Lines travel as hashes. Only those of a leaf with several distinct lines are fetched again, to be
compared token by token, and no large leaf is gathered in one task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from emberline.llm.tables import (
    nest_rows,
    skew_join,
    materialize_parquet,
    select_texts,
    unnest_with_text,
)
from emberline.operators.relational import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    union_all,
)
from emberline.runtime import broadcast_if_small, materialize

MIN_DOCUMENTS = 3
# A line of more tokens is a passage, which even two texts do not share by chance.
PASSAGE_TOKENS = 50

_BROADCAST_LINES = 1_000_000
_BROADCAST_VARIANTS = 500_000
_HOT_LEAF_LINES = 2000
_MAX_ID = (1 << 63) - 1


@dataclass(frozen=True)
class TemplateTree:
    """How lines are parsed.

    ``depth`` leading tokens choose the leaf and are never generalised. Each later token is
    constant or variable by itself, however long the line is.
    """

    depth: int = 2
    similarity: float = 0.7

    def __post_init__(self):
        if self.depth < 1 or not 0 < self.similarity <= 1:
            raise ValueError("depth must be positive, and similarity in (0, 1].")


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """All rows and columns, without the lines whose template is in ``min_documents`` texts.

    A template of over ``PASSAGE_TOKENS`` tokens recurs from two texts on; while it is in fewer
    than ``min_documents``, its first text always keeps it.

    Equal texts count once, so copies and repeated rows do not erase each other. With
    ``keep_first``, a template stays in the text of least ``doc_id`` that has it; null ids come
    last, and ties go by a hash of the text. Blank lines stay, as do null and empty texts. A text
    that loses every line becomes empty. ``n_chars``, if present, follows a changed text.
    """
    recurring = find_recurring_lines(docs, min_documents, keep_first, tree)
    cuts = materialize(
        aggregate(recurring, ["doc_id", "text_key"], cut="collect_set(line_no)")
    )
    (n_lines,) = cuts.selectExpr("coalesce(sum(size(cut)), 0)").first()
    is_same_row = expr(
        "bigint(doc.doc_id) <=> doc_id AND xxhash64(doc.text) = text_key"
    )
    cuts = broadcast_if_small(cuts, n_lines, _BROADCAST_LINES)
    rows = nest_rows(docs).join(cuts, is_same_row, "left")

    rows = with_columns_evaluated_once(
        rows, lines=r"if(cut IS NULL, NULL, split(doc.text, '\n'))"
    )
    kept = "transform(array_except(sequence(0, size(lines) - 1), cut), i -> lines[i])"
    return unnest_with_text(
        rows, expr(rf"if(cut IS NULL, doc.text, array_join({kept}, '\n'))")
    )


def find_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """The lines to drop: ``doc_id``, ``text_key``, ``line_no``, ``template`` and ``n_texts``."""
    lines = materialize_parquet(_parse_lines(select_texts(docs), tree), "lines")
    general = materialize(
        _extract_templates(select_texts(docs), lines, min_documents, tree)
    )
    matched = skew_join(lines, general, ["line_key"], "n_rows", "left", is_sparse=True)
    uses = aggregate(
        with_columns(matched, template="coalesce(template, line_key)"),
        ["template", "text_key"],
        n_rows="count(*)",
        n_tokens="max(n_tokens)",
        doc_id=f"coalesce(min(doc_id), {_MAX_ID})",
    )
    templates = aggregate(
        uses,
        ["template"],
        n_texts="count(*)",
        n_rows="sum(n_rows)",
        n_tokens="max(n_tokens)",
        first_text="min(struct(doc_id, text_key)).text_key",
    )
    recurring = templates.filter(
        f"n_texts >= {_recurrence_threshold(min_documents)}"
    ).drop("n_tokens")

    variants = recurring.join(
        general.withColumnRenamed("n_rows", "n_own"), "template", "left"
    )
    variants = with_columns(
        variants,
        line_key="coalesce(line_key, template)",
        n_rows="coalesce(n_own, n_rows)",
    )
    dropped = skew_join(lines, variants, ["line_key"], "n_rows", is_sparse=True)
    spares_first = lit(keep_first) | (col("n_texts") < min_documents)
    dropped = dropped.filter(~spares_first | expr("text_key != first_text"))
    return dropped.select("doc_id", "text_key", "line_no", "template", "n_texts")


def _recurrence_threshold(min_documents: int) -> str:
    """In how many texts a template of ``n_tokens`` must be to recur."""
    return f"if(n_tokens > {PASSAGE_TOKENS}, {min(min_documents, 2)}, {min_documents})"


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Each line that has a token, as hashes of itself and of its ``leaf``."""
    keyed = with_columns_evaluated_once(docs, text_key="xxhash64(text)")
    lines = keyed.selectExpr(
        "doc_id", "text_key", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    tokens = with_columns_evaluated_once(lines, tokens=_tokenize_line()).filter(
        "tokens[0] != ''"
    )
    return with_columns(tokens, n_tokens="size(tokens)").selectExpr(
        "doc_id",
        "text_key",
        "line_no",
        "n_tokens",
        "xxhash64(tokens) AS line_key",
        f"xxhash64(n_tokens, slice(tokens, 1, {tree.depth})) AS leaf",
    )


def _tokenize_line() -> str:
    spaced = r"trim(regexp_replace(line, r'\s+', ' '))"
    masked = rf"regexp_replace({spaced}, r'(?<!\S)[^\s0-9]*+[0-9]\S*+', '<*>')"
    # Most lines need neither rewrite. One that is all numbers stays literal, or every row of
    # figures would have the same template.
    normal = rf"""CASE
        WHEN NOT (line RLIKE r'[0-9\t-\r]' OR contains(line, '  ')) THEN trim(line)
        WHEN line RLIKE r'(?<!\S)[^\s0-9]++(?!\S)' THEN {masked}
        ELSE {spaced} END"""
    return f"split({normal}, ' ')"


def _extract_templates(
    docs: DataFrame, lines: DataFrame, min_documents: int, tree: TemplateTree
) -> DataFrame:
    """The ``template`` and ``n_rows`` of each distinct line that may recur in other forms."""
    variants = materialize_parquet(
        _find_line_variants(docs, lines, min_documents), "line-variants"
    )
    shared = "sort_array(collect_list(struct(support, cell)), false)"
    profiles = union_all(
        aggregate(cells, ["leaf", "line_key", "n_tokens", "n_rows"], cells=shared)
        for cells in _count_shared_tokens(variants)
    )
    n_needed = f"int(ceil({tree.similarity} * n_tokens))"
    similar = profiles.filter(f"size(cells) >= {n_needed}")
    constants = "filter(cells, c -> c.support >= least_support).cell"
    return with_columns_evaluated_once(
        similar, least_support=f"cells[{n_needed} - 1].support"
    ).selectExpr("line_key", "n_rows", f"xxhash64({constants}) AS template")


def _find_line_variants(
    docs: DataFrame, lines: DataFrame, min_documents: int
) -> DataFrame:
    """One ``line`` for each ``line_key`` of a leaf that has several, among enough ``n_lines``."""
    leaves = aggregate(
        lines,
        ["leaf", "n_tokens"],
        n_lines="count(*)",
        varies="min(line_key) < max(line_key)",
    )
    mixed = leaves.filter(
        f"varies AND n_lines >= {_recurrence_threshold(min_documents)}"
    )
    keys = ["leaf", "line_key", "n_tokens", "n_lines"]
    found = aggregate(
        skew_join(
            lines, mixed.select("leaf", "n_lines"), ["leaf"], "n_lines", is_sparse=True
        ),
        keys,
        n_rows="count(*)",
        place="min(struct(doc_id, text_key, line_no))",
    )
    places = materialize(found.select(*keys, "n_rows", "place.*"))
    is_same_row = expr("doc.doc_id <=> doc_id AND xxhash64(doc.text) = text_key")
    wanted = f"collect_list(struct({', '.join(keys)}, n_rows, line_no))"
    requests = aggregate(places, ["doc_id", "text_key"], wanted=wanted)
    requests = broadcast_if_small(requests, places.count(), _BROADCAST_VARIANTS)
    rows = with_columns_evaluated_once(
        nest_rows(docs).join(requests, is_same_row), lines=r"split(doc.text, '\n')"
    )
    fetched = rows.selectExpr(
        "inline(transform(wanted, w -> struct(w, lines[w.line_no])))"
    )
    # A repeated row delivers its lines again.
    return fetched.toDF("variant", "line").select("variant.*", "line").distinct()


def _count_shared_tokens(variants: DataFrame) -> Iterator[DataFrame]:
    """Each token that several lines of a leaf have in one position: its ``cell`` and ``support``.

    Ordinary leaves are shuffled once, a row per line, and all their counting is local. Hot leaves
    are spread by line and by cell, and their counts are summed before they move.
    """

    def cells_of(some: DataFrame) -> DataFrame:
        line = ["leaf", "line_key", "n_tokens", "n_rows"]
        tokens = some.selectExpr(
            *line, f"posexplode({_tokenize_line()}) AS (number, token)"
        )
        return tokens.selectExpr(*line, "xxhash64(leaf, number, token) AS cell")

    is_hot = col("n_lines") > _HOT_LEAF_LINES
    cells = cells_of(variants.filter(~is_hot).repartition("leaf"))
    yield with_columns(cells, support="count(*) OVER (PARTITION BY leaf, cell)").filter(
        "support > 1"
    )

    hot = variants.filter(is_hot)
    if not hot.isEmpty():
        cells = cells_of(hot)
        shared = aggregate(cells, ["cell"], support="count(*)").filter("support > 1")
        yield skew_join(cells, shared, ["cell"], "support")
