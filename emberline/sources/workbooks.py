"""Read manually uploaded workbooks: select each market's file, detect its header, extract rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from emberline import files
from emberline.functions.parsing import DATE_FORMATS, parse_date, parse_number
from emberline.functions.text import (
    select_option,
    keyword_match,
    sql_literal,
    sql_literals,
    trim_whitespace,
)
from emberline.operators.relational import (
    aggregate,
    with_columns,
    explode_cases,
    create_local_table,
    union_all,
)
from emberline.runtime import materialize, ensure_min_parallelism
from emberline.sources.archive import TABLE_SCHEMAS
from emberline.sources.landing import list_landed_files, path_id_expr, with_file_content
from emberline.sources.xlsx import CellSelection, decode_workbooks

Keywords = tuple[str, ...]

CELL_POSITION = ("file_id", "sheet_idx", "row_idx", "col_idx")
SELECTION_KEY = ("market_id", "source_name")
SELECTED_FILE_KEY = (*SELECTION_KEY, "file_id")
SELECTION_ORDER = ("file_path", "modified_at", "file_id")

# File signature of a binary .xls workbook, whose cells must be supplied as a Parquet grid.
_XLS_MAGIC_BYTES = "X'D0CF11E0A1B11AE1'"


@dataclass(frozen=True)
class WorkbookRule:
    """Configuration for identifying a source's workbook and extracting its monthly series.

    The header is the first row among the top ``header_depth`` of any sheet in which every group
    of ``header_words`` matches a cell. The value comes from the leftmost column whose header has
    one of ``value_words`` and none of ``decoy_words``. If ``minus_words`` is set, a second column
    matched the same way is subtracted. The date is in the first column, in one of ``date_formats``;
    date-formatted cells are read as yyyy-MM-dd.
    """

    source_name: str
    path_word: str
    header_words: tuple[Keywords, ...]
    value_words: Keywords
    minus_words: Keywords = ()
    decoy_words: Keywords = ()
    endings: Keywords = (".xlsx",)
    path_decoys: Keywords = ()
    header_depth: int = 15
    first_row_fallback: bool = False
    grouped_digits: bool = False
    monthly_mean: bool = True
    date_formats: Keywords = DATE_FORMATS


# Subfolders to search for each market, and the keywords that identify each source.
SEARCHED_FOLDERS = ("", "data/", "manual/", "data/manual/")
_EXPOSURE_KEYWORDS = ("exposure", "mean", "average", "number")
MARGIN_DEBT = WorkbookRule(
    "margin_debt",
    path_word="margin",
    path_decoys=("margin_debt",),
    header_words=(("debit",),),
    value_words=("debit",),
    grouped_digits=True,
    monthly_mean=False,
)
MANAGER_EXPOSURE = WorkbookRule(
    "naaim",
    path_word="naaim",
    header_words=(("date",), _EXPOSURE_KEYWORDS),
    value_words=_EXPOSURE_KEYWORDS,
    decoy_words=("bear", "bull", "quart", "median", "most", "s&p", "sp500", "date"),
    first_row_fallback=True,
)
BULL_BEAR_SPREAD = WorkbookRule(
    "aaii_spread",
    path_word="aaii",
    endings=(".xls", ".xlsx"),
    header_words=(("bullish",), ("bearish",)),
    header_depth=20,
    value_words=("bullish",),
    minus_words=("bearish",),
    decoy_words=("average", "avg", "mov", "spread", "dev", "8-week", "8 week"),
)
RULES = (MARGIN_DEBT, MANAGER_EXPOSURE, BULL_BEAR_SPREAD)


def per_rule_expr(
    rules: Sequence[WorkbookRule], build_expr: Callable[[WorkbookRule], str]
) -> str:
    """Build SQL that evaluates ``build_expr(rule)`` for the rule of each row's ``source_name``."""
    return select_option(
        "source_name", {rule.source_name: build_expr(rule) for rule in rules}
    )


def list_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """List files without opening them. ``market_id`` is null outside ``<folder>/<market_id>/``."""
    return list_landed_files(spark, folder).selectExpr(
        "delivery_id AS file_id",
        "try_cast(folder AS BIGINT) AS market_id",
        "name AS file_path",
        "delivered_at AS modified_at",
        "location",
    )


def read_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Read any workbook cells supplied as Parquet grids, which legacy .xls files require.

    Cells of a manually uploaded file have no ``file_id``, so it is derived from their
    ``market_id`` and their ``file_path`` relative to that market's folder.
    """
    if not files.exists(spark, folder):
        return create_local_table(spark, [], TABLE_SCHEMAS["sheet_cells"])
    schema = f"{TABLE_SCHEMAS['sheet_cells']}, market_id bigint, file_path string"
    fallback_id_expr = path_id_expr("array(string(market_id), file_path)")
    cells = spark.read.schema(schema).parquet(folder)
    return with_columns(cells, file_id=f"coalesce(file_id, {fallback_id_expr})").drop(
        "market_id", "file_path"
    )


def find_misplaced_uploads(
    uploads: DataFrame, rules: Sequence[WorkbookRule] = RULES
) -> DataFrame:
    """Return uploads outside any market folder, with ``source_name`` inferred from the path."""
    when_clauses = (
        f"WHEN {keyword_match('file_path', [rule.path_word])} THEN {sql_literal(rule.source_name)}"
        for rule in rules
    )
    return with_columns(
        uploads.filter("market_id IS NULL"),
        source_name=f"CASE {' '.join(when_clauses)} END",
    )


def ensure_content(uploads: DataFrame) -> DataFrame:
    """Load ``content`` if ``uploads`` is a file listing; return table rows unchanged."""
    return with_file_content(uploads) if "location" in uploads.columns else uploads


def find_candidates(
    uploads: DataFrame, rules: Sequence[WorkbookRule] = RULES
) -> DataFrame:
    """Return one row per upload and source whose rule matches its path. Content is not checked."""

    def path_match_expr(rule: WorkbookRule) -> str:
        has_extension = " OR ".join(
            f"endswith(file_path, {sql_literal(ext)})" for ext in rule.endings
        )
        exclusions = (
            f"NOT contains(file_path, {sql_literal(word)})" for word in rule.path_decoys
        )
        return " AND ".join(
            [
                f"({has_extension})",
                keyword_match("file_path", [rule.path_word]),
                *exclusions,
            ]
        )

    eligible_uploads = uploads.filter(
        f"regexp_extract(file_path, '(?s)^.*/', 0) IN ({sql_literals(SEARCHED_FOLDERS)}) "
        "AND NOT startswith(substring_index(file_path, '/', -1), '.') AND market_id IS NOT NULL"
    )
    cases = {rule.source_name: {"fits": path_match_expr(rule)} for rule in rules}
    match_results = explode_cases(
        eligible_uploads, ["market_id", *SELECTION_ORDER], "source_name", cases
    )
    return match_results.filter("fits").drop("fits")


def select_workbooks(
    uploads: DataFrame, rules: Sequence[WorkbookRule] = RULES
) -> DataFrame:
    """Select the candidate whose path sorts last per market and source, breaking ties by recency."""
    selected_files = aggregate(
        find_candidates(uploads, rules),
        SELECTION_KEY,
        pick=f"max(struct({', '.join(SELECTION_ORDER)}))",
        n_candidates="count(*)",
    )
    return selected_files.selectExpr(*SELECTION_KEY, "pick.*", "n_candidates")


def with_content(selected_files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add ``content`` to the selected files, fetching it once. Other files are never opened."""
    joined_df = selected_files.join(
        uploads.drop("market_id", "file_path", "modified_at"), "file_id"
    )
    return ensure_min_parallelism(materialize(ensure_content(joined_df)))


def workbook_cells(uploads: DataFrame, grids: DataFrame) -> DataFrame:
    """Read the non-empty cells of ``uploads`` from their content, falling back to ``grids``.

    Unreadable content produces a single row with an ``error`` and no position.
    """
    return union_all(
        _read_cell_sources(uploads, grids.distinct(), ["file_id"], CellSelection())
    )


def read_selected_cells(
    selected_files: DataFrame, grids: DataFrame, rules: Sequence[WorkbookRule] = RULES
) -> DataFrame:
    """Read the cells of ``selected_files``, which must include a ``content`` column.

    Grid cells are not deduplicated because no downstream step counts cells. Below the candidate
    header rows, the decoder emits only columns that a rule may read. Each file also gets a
    placeholder row without a cell, so that unreadable files still receive a status.
    """
    keywords = tuple(
        word for rule in rules for word in (*rule.value_words, *rule.minus_words)
    )
    selection = CellSelection(max(rule.header_depth for rule in rules), keywords)
    cells = union_all(
        [
            *_read_cell_sources(selected_files, grids, SELECTED_FILE_KEY, selection),
            selected_files.select(*SELECTED_FILE_KEY),
        ]
    )
    return cells.drop("sheet_name", "error")


def _read_cell_sources(
    uploads: DataFrame,
    grids: DataFrame,
    keep_columns: Sequence[str],
    selection: CellSelection,
) -> list[DataFrame]:
    grid_uploads = uploads.filter(
        f"content IS NULL OR startswith(content, {_XLS_MAGIC_BYTES})"
    )
    return [
        decode_workbooks(
            uploads.filter("content IS NOT NULL"), keep_columns, selection
        ),
        grids.filter("cell_text != ''").join(
            grid_uploads.select(*keep_columns), "file_id"
        ),
    ]


def detect_layouts(
    cells: DataFrame, rules: Sequence[WorkbookRule] = RULES
) -> DataFrame:
    """Return each file's ``status`` and, if it is 'ok', its sheet, header row and value columns."""
    first_row_expr = "min(struct(sheet_idx, header_row, value_col, minus_col))"
    allows_fallback = per_rule_expr(
        rules, lambda rule: sql_literal(rule.first_row_fallback)
    )
    needs_minus_col = per_rule_expr(
        rules, lambda rule: sql_literal(bool(rule.minus_words))
    )
    headers = aggregate(
        _find_header_candidates(cells, rules),
        SELECTED_FILE_KEY,
        n_rows="count(sheet_idx)",
        header=f"coalesce({first_row_expr} FILTER (WHERE is_header), "
        f"{first_row_expr} FILTER (WHERE {allows_fallback} AND sheet_idx = 0 AND header_row = 0))",
    )
    status_expr = f"""CASE
        WHEN n_rows = 0 THEN 'unreadable'
        WHEN header IS NULL AND NOT {allows_fallback} THEN 'no_header'
        WHEN header.value_col IS NULL OR ({needs_minus_col} AND header.minus_col IS NULL)
            THEN 'no_column'
        ELSE 'ok' END"""
    layout_columns = ("sheet_idx", "header_row", "value_col", "minus_col")
    return with_columns(headers, status=status_expr).selectExpr(
        *SELECTED_FILE_KEY,
        "status",
        *(f"if(status = 'ok', header.{c}, NULL) AS {c}" for c in layout_columns),
    )


def _find_header_candidates(
    cells: DataFrame, rules: Sequence[WorkbookRule]
) -> DataFrame:
    """Flag which of each sheet's top rows match the header rule and locate their value columns."""

    def leftmost_match_expr(get_keywords: Callable[[WorkbookRule], Keywords]) -> str:
        is_match = per_rule_expr(
            rules, lambda r: keyword_match("text", get_keywords(r), r.decoy_words)
        )
        return f"min(col_idx) FILTER (WHERE {is_match})"

    def is_header_expr(rule: WorkbookRule) -> str:
        group_matches = (
            f"bool_or({keyword_match('text', keywords)})"
            for keywords in rule.header_words
        )
        return " AND ".join([f"header_row < {rule.header_depth}", *group_matches])

    # Rows past the header search depth form a single group, used only to show the file has cells.
    max_depth = max(rule.header_depth for rule in rules)
    header_cells = with_columns(
        cells,
        header_row=f"least(row_idx, {max_depth})",
        text=f"CASE WHEN row_idx < {max_depth} THEN cell_text END",
    )
    return aggregate(
        header_cells,
        [*SELECTED_FILE_KEY, "sheet_idx", "header_row"],
        is_header=per_rule_expr(rules, is_header_expr),
        value_col=leftmost_match_expr(lambda rule: rule.value_words),
        minus_col=leftmost_match_expr(lambda rule: rule.minus_words),
    )


def extract_records(
    layouts: DataFrame, cells: DataFrame, rules: Sequence[WorkbookRule] = RULES
) -> DataFrame:
    """Extract the rows below each valid header that have an ``obs_date`` and an ``obs_value``."""
    data_cells = cells.join(
        layouts.filter("status = 'ok'"), [*SELECTED_FILE_KEY, "sheet_idx"]
    ).filter("row_idx > header_row AND col_idx IN (0, value_col, minus_col)")
    number_expr = per_rule_expr(
        rules, lambda rule: parse_number("cell_text", rule.grouped_digits)
    )
    typed_cells = with_columns(
        with_columns(
            data_cells,
            date_text=f"CASE WHEN col_idx = 0 THEN {trim_whitespace('cell_text')} END",
        ),
        day=per_rule_expr(
            rules, lambda rule: parse_date("date_text", rule.date_formats)
        ),
        number=f"CASE WHEN col_idx IN (value_col, minus_col) THEN {number_expr} END",
    )
    records = aggregate(
        typed_cells,
        [*SELECTED_FILE_KEY, "row_idx"],
        obs_date="max(day)",
        obs_value="max(number) FILTER (WHERE col_idx = value_col) - "
        "if(max(minus_col) IS NULL, 0D, max(number) FILTER (WHERE col_idx = minus_col))",
    )
    return records.filter("obs_date IS NOT NULL AND obs_value IS NOT NULL")
