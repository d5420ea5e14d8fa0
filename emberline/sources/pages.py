"""Parse scraped HTML pages whose first table has a date and a value in each row."""

import html
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, when

from emberline.functions.text import select_option, collapse_whitespace, sql_literal
from emberline.operators.relational import with_columns, with_columns_evaluated_once
from emberline.sources.landing import read_texts_by_source

# Used to strip comments, scripts and tag attributes, so that text inside a comment or a quoted
# attribute cannot be mistaken for markup.
_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script(?=[\s/>]).*?(?:</script\s*>|\z)"
    r"""|(</?[a-z][^\s/>]*+)(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+(>)"""
)
_TAG_PATTERN = r"</?[A-Za-z][^>]*>"

# End tags are optional, so an element also ends where the next one begins.
_TABLE_PATTERN = r"(?is)<table>(.*?)(?:</table>|\z)"
_ROW_PATTERN = r"(?is)<tr>(.*?)(?=</?tr>|\z)"
_CELL_PATTERN = r"(?is)<td>(.*?)(?=</?t(?:d|h|head|body|foot)>|\z)"

# HTML entities common in tables: these named entities, plus numeric references for printable ASCII,
# the no-break space and the Unicode General Punctuation block.
_COMMON_NAMED_ENTITIES = (
    "&nbsp;",
    "&amp;",
    "&lt;",
    "&gt;",
    "&quot;",
    "&ndash;",
    "&mdash;",
    "&dagger;",
)
_COMMON_NUMERIC_ENTITY_PATTERN = (
    "&#(?:3[2-9]|[4-9][0-9]|160|82[0-9]{2}|(?i:x(?:[2-6]|20[0-6])[0-9a-f]|xa0));"
)
_COMMON_ENTITY_PATTERN = "|".join(
    [*_COMMON_NAMED_ENTITIES, _COMMON_NUMERIC_ENTITY_PATTERN]
)


def read_pages(
    spark: SparkSession, folder: str, sources: Iterable[str] | None = None
) -> DataFrame:
    """Read pages at ``<folder>/<source_name>/<market_id>.html`` for the given or all sources."""
    return read_texts_by_source(spark, folder, "page_id", "fetched_at", "html", sources)


def validate_pages(pages: DataFrame) -> DataFrame:
    """Add the first table's raw ``table_rows`` and a rejection ``reason`` (null if valid)."""
    stripped_df = with_columns(
        pages, _bare=f"regexp_replace(html, {sql_literal(_MARKUP_PATTERN)}, '$1$2')"
    )
    rows_expr = f"regexp_extract_all(regexp_extract(_bare, {sql_literal(_TABLE_PATTERN)}), {sql_literal(_ROW_PATTERN)})"
    cells_expr = f"transform({rows_expr}, tr -> regexp_extract_all(tr, {sql_literal(_CELL_PATTERN)}))"
    data_rows_expr = f"CASE WHEN _bare RLIKE '(?i)<table>' THEN filter({cells_expr}, tr -> size(tr) > 0) END"
    reason_expr = """CASE
        WHEN table_rows IS NULL THEN 'no_table'
        WHEN NOT array_max(transform(table_rows, tr -> size(tr))) <=> 2 THEN 'bad_table' END"""
    return with_columns(
        with_columns_evaluated_once(stripped_df, table_rows=data_rows_expr).drop(
            "_bare"
        ),
        reason=reason_expr,
    )


def _decode_rare_entities(texts: pa.Array) -> pa.Array:
    dict_encoded = texts.dictionary_encode()
    decoded = pa.array(
        map(html.unescape, dict_encoded.dictionary.to_pylist()), texts.type
    )
    return decoded.take(dict_encoded.indices)


def _decode_entities(text: str) -> Column:
    """Decode HTML entities in column ``text``. Only values with rare entities go to the UDF."""
    tokens_expr = f"regexp_extract_all({text}, r'&[^;]*;|[^&]+', 0)"
    hex_code_expr = "if(lower(left(e, 3)) = '&#x', substr(e, 4, length(e) - 4), hex(int(btrim(e, '&#;'))))"
    named_entities = {
        name: sql_literal(html.unescape(name)) for name in _COMMON_NAMED_ENTITIES
    }
    char_expr = select_option(
        "e", named_entities, f"decode(unhex(lpad({hex_code_expr}, 4, '0')), 'UTF-16BE')"
    )
    native_expr = f"array_join(transform({tokens_expr}, e -> if(startswith(e, '&'), {char_expr}, e)), '')"
    has_rare_entity = col(text).rlike(f"(?!{_COMMON_ENTITY_PATTERN})&")
    udf_decoded = arrow_udf(_decode_rare_entities, "string")(
        when(has_rare_entity, col(text))
    )
    passthrough = when(~col(text).contains("&"), col(text))
    return passthrough.when(has_rare_entity, udf_decoded).otherwise(expr(native_expr))


def extract_first_table_rows(validated_pages: DataFrame) -> DataFrame:
    """Extract the data rows of each valid page as cleaned ``date_text`` and ``value_text``."""
    rows = validated_pages.filter("reason IS NULL").selectExpr(
        "page_id",
        "posexplode(table_rows) AS (row_no, cells)",
        "market_id",
        "source_name",
    )
    columns = ("date_text", "value_text")
    tag_pattern = sql_literal(_TAG_PATTERN)
    text_exprs = {
        name: f"regexp_replace(get(cells, {i}), {tag_pattern}, '')"
        for i, name in enumerate(columns)
    }
    decoded_df = (
        with_columns_evaluated_once(rows, **text_exprs)
        .drop("cells")
        .withColumns({c: _decode_entities(c) for c in columns})
    )
    return with_columns(
        decoded_df, **{name: collapse_whitespace(name) for name in columns}
    )
