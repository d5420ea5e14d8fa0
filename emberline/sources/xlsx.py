"""Decode xlsx files into a table of cells, one file at a time within each task."""

import io
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import chain, islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.operators.relational import column_ddl

CELL_COLUMNS = (
    "sheet_idx int, row_idx int, col_idx int, sheet_name string, cell_text string"
)
_DECODED_CELL_TYPE = pa.struct(
    [
        *((name, pa.int32()) for name in ("sheet_idx", "row_idx", "col_idx")),
        *((name, pa.string()) for name in ("sheet_name", "cell_text", "error")),
    ]
)
_BATCH_CELLS = 50_000

# Exceptions the standard library raises for a corrupt ZIP archive or XML part.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Built-in date format IDs and worksheet size limits (ECMA-376).
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)}
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384


@dataclass(frozen=True)
class CellSelection:
    """Filter for the cells to return from a workbook. Selects all cells by default.

    The first ``depth`` rows of each sheet are kept in full. Later rows keep only the columns that
    contain one of ``words`` (case-insensitive) in those header rows, plus the sheet's first column
    if any column matches. A workbook's first cell is always kept to show that it is not empty.
    """

    depth: int = _MAX_ROWS
    words: tuple[str, ...] = ()

    def columns(self, cells: Iterable[tuple]) -> set[tuple[int, int]]:
        """Return the (sheet index, column index) of each column to keep in full."""
        keywords = [word.lower() for word in self.words]
        return {
            (sheet, selected_column)
            for sheet, row, column, _, text in cells
            if keywords
            and row < self.depth
            and any(word in text.lower() for word in keywords)
            for selected_column in (0, column)
        }


def decode_workbooks(
    workbooks: DataFrame,
    keep_cols: Sequence[str],
    selection: CellSelection = CellSelection(),
) -> DataFrame:
    """Decode ``content`` into one row of text per non-empty cell, passing through ``keep_cols``.

    An unreadable file yields a single row with ``error`` set and does not affect other files.
    """
    schema = f"{column_ddl(workbooks, keep_cols)}, {CELL_COLUMNS}, error string"
    decode = partial(_decode_batches, selection=selection)
    return workbooks.select(*keep_cols, "content").mapInArrow(decode, schema)


def _decode_batches(
    batches: Iterable[pa.RecordBatch], selection: CellSelection = CellSelection()
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        decoded = (
            (file_idx, cell)
            for file_idx, content in enumerate(batch["content"])
            for cell in _read_cells_or_error(content.as_py(), selection)
        )
        while chunk := list(islice(decoded, _BATCH_CELLS)):
            file_indices, cells = map(list, zip(*chunk))
            metadata = batch.drop_columns("content").take(file_indices)
            columns = [
                *metadata.columns,
                *pa.array(cells, _DECODED_CELL_TYPE).flatten(),
            ]
            yield pa.record_batch(
                columns, names=[*metadata.column_names, *_DECODED_CELL_TYPE.names]
            )


def _read_cells_or_error(content: bytes, selection: CellSelection) -> Iterable[tuple]:
    """Return the selected cells, or a single error row if the workbook fails to parse.

    A workbook too large to buffer is validated in full and then read a second time.
    """
    try:
        cells = read_cells(content)
        buffered = list(islice(cells, _BATCH_CELLS))
        selected_columns = selection.columns(chain(buffered, cells))
    except _CORRUPT_FILE_ERRORS as error:
        return [(*[None] * 5, f"{type(error).__name__}: {error}")]
    cells = buffered if len(buffered) < _BATCH_CELLS else read_cells(content)
    return (
        (sheet, row, column, name, text, None)
        for cell_idx, (sheet, row, column, name, text) in enumerate(cells)
        if row < selection.depth or (sheet, column) in selected_columns or cell_idx == 0
    )


def read_cells(content: bytes) -> Iterator[tuple[int, int, int, str, str]]:
    """Yield (sheet index, row, column, sheet name, text) for each non-empty cell in a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def read_part(path: str | None) -> Element:
            return (
                ElementTree.fromstring(archive.read(path))
                if path
                else Element("absent")
            )

        def read_rels(folder: str, name: str) -> dict[str, str]:
            """Return a part's relationship targets, keyed by both relationship ID and type."""
            targets = {}
            for rel in read_part(posixpath.join(folder, "_rels", f"{name}.rels")):
                target = posixpath.normpath(
                    posixpath.join(folder, rel.attrib["Target"])
                )
                rel_type = rel.attrib["Type"].rpartition("/")[2]
                targets[rel.attrib["Id"]] = targets[rel_type] = target.lstrip("/")
            return targets

        has_root_rels = "_rels/.rels" in archive.namelist()
        book_path = (
            read_rels("", "")["officeDocument"] if has_root_rels else "xl/workbook.xml"
        )
        book = read_part(book_path)
        part_paths = read_rels(*posixpath.split(book_path))
        shared_strings = [
            _join_text_runs(item) for item in read_part(part_paths.get("sharedStrings"))
        ]
        date_styles = _find_date_styles(read_part(part_paths.get("styles")))
        is_1904 = any(
            p.get("date1904") in ("1", "true") for p in book.iterfind("{*}workbookPr")
        )

        for sheet_idx, sheet in enumerate(book.iterfind("{*}sheets/{*}sheet")):
            (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
            for row, column, cell in _iter_positioned_cells(
                archive.open(part_paths[rel_id])
            ):
                if text := _cell_text(cell, shared_strings, date_styles, is_1904):
                    yield sheet_idx, row, column, sheet.get("name"), text


def _iter_positioned_cells(sheet: io.IOBase) -> Iterator[tuple[int, int, Element]]:
    """Yield (row, column, cell). A cell without an address is placed after the previous cell."""
    row = -1
    for _, element in ElementTree.iterparse(sheet):
        if element.tag.rpartition("}")[2] != "row":
            continue
        row = int(element.get("r", row + 2)) - 1
        column = -1
        for cell in element:
            address = cell.get("r", "")
            letters = address.rstrip("0123456789")
            column = _column_index(letters) if letters else column + 1
            row = int(address[len(letters) :]) - 1 if letters else row
            if not (0 <= row < _MAX_ROWS and 0 <= column < _MAX_COLUMNS):
                raise ValueError("A cell lies outside the sheet.")
            yield row, column, cell
        element.clear()


def _column_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - ord("A") + 1
    return number - 1


def _join_text_runs(item: Element) -> str:
    return "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )


def _find_date_styles(styles: Element) -> set[int]:
    """Return the indices of the cell styles that format a number as a date."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
        tokens = set(
            re.sub(
                r'"[^"]*"|\[[^]]*]|[\\_*].', "", num_fmt.attrib["formatCode"]
            ).lower()
        )
        # In a format with hours or seconds, 'm' means minutes rather than months.
        has_month = "m" in tokens and not tokens & set("hs:")
        is_date[int(num_fmt.attrib["numFmtId"])] = has_month or bool(tokens & set("yd"))
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {i for i, style in cell_styles if is_date.get(int(style.get("numFmtId", 0)))}


def _cell_text(
    cell: Element, shared_strings: list[str], date_styles: set[int], is_1904: bool
) -> str:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_join_text_runs, cell.iterfind("{*}is")))
    raw_value = cell.findtext(cell.tag[:-1] + "v")
    if not raw_value or cell_type == "e":
        return ""
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value in ("1", "true") else "FALSE"
    if cell_type == "d":
        return raw_value[:10]
    if cell_type == "n" and int(cell.get("s", 0)) in date_styles:
        return _parse_serial_date(raw_value, is_1904)
    return raw_value


def _parse_serial_date(serial: str, is_1904: bool) -> str:
    """Convert an Excel date serial to an ISO date, or return it unchanged if it is invalid."""
    try:
        days = float(serial) // 1
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        epoch = date(1904, 1, 1) if is_1904 else date(1899, 12, 31 if days < 60 else 30)
        return (epoch + timedelta(days)).isoformat()
    except (OverflowError, ValueError):
        return serial
