"""Sequential reference implementations for pages, workbooks and rejects, using stdlib parsers."""

import io
import json
import math
import re
import zipfile
import zlib
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import cache
from html.parser import HTMLParser
from string import ascii_uppercase
from xml.dom import minidom

import pandas as pd

from tests.support import read_archive_table, run_reference_sql

EXCEL_COLUMN_LETTERS = [
    first + last for first in ["", *ascii_uppercase] for last in ascii_uppercase
]
EXPOSURE_KEYWORDS = ("exposure", "mean", "average", "number")
EXPOSURE_EXCLUDE_KEYWORDS = (
    "bear",
    "bull",
    "quart",
    "median",
    "most",
    "s&p",
    "sp500",
    "date",
)
SHARE_EXCLUDE_KEYWORDS = ("average", "avg", "mov", "spread", "dev", "8-week", "8 week")


def to_date(text):
    for pattern in ("%Y-%m-%d", "%Y-%m", "%m/%d/%Y", "%b %d, %Y"):
        try:
            return datetime.strptime((text or "").strip(), pattern).date()
        except ValueError:
            continue
    return None


def to_number(text):
    try:
        number = float(text or "")
    except ValueError:
        return None
    return number if math.isfinite(number) else None


def month_end(day):
    return (pd.Timestamp(day) + pd.offsets.MonthEnd(0)).date()


class FirstTableParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.rows = None
        self.is_open = False
        self.in_cell = False
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "table" and self.rows is None:
            self.rows, self.is_open = [], True
        elif self.is_open and tag in ("tr", "td", "th"):
            self.in_cell = tag == "td"
            if tag == "tr":
                self.rows.append([])
            elif tag == "td":
                self.rows[-1].append("")

    def handle_endtag(self, tag):
        self.in_cell &= tag not in ("td", "tr", "table")
        self.is_open &= tag != "table"

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1] += data

    def data_rows(self):
        rows = [
            [" ".join(cell.split()) for cell in row] for row in self.rows or [] if row
        ]
        return (
            [[*row, None][:2] for row in rows]
            if max(map(len, rows), default=0) == 2
            else []
        )


def html_table_rows(archive):
    rows = [
        (page["page_id"], row_no, page["market_id"], page["source_name"], *cells)
        for page in read_archive_table(archive, "source_pages").to_pylist()
        for row_no, cells in enumerate(FirstTableParser(page["html"]).data_rows())
    ]
    columns = [
        "page_id",
        "row_no",
        "market_id",
        "source_name",
        "date_text",
        "value_text",
    ]
    return pd.DataFrame(rows, columns=columns)


def page_series(archive, source):
    pages = read_archive_table(archive, "source_pages").to_pylist()
    latest_by_market = {}
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"])):
        if page["source_name"] == source and (
            rows := FirstTableParser(page["html"]).data_rows()
        ):
            latest_by_market[page["market_id"]] = rows
    monthly_values = {}
    for market, rows in latest_by_market.items():
        tokens = [
            re.findall(r"[0-9.]+|$", (value or "").replace(",", ""))[0]
            for _, value in rows
        ]
        parsed = [
            (to_date(row[0]), to_number(token)) for row, token in zip(rows, tokens)
        ]
        for day, value in sorted(
            (pair for pair in parsed if None not in pair), key=lambda p: p[0]
        ):
            monthly_values[market, month_end(day)] = value
    rows = [(*key, value) for key, value in monthly_values.items()]
    return pd.DataFrame(rows, columns=["market_id", "obs_date", source])


def read_xlsx_cells(content):
    package = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(path, tag):
        if path not in package.namelist():
            return []
        return minidom.parseString(package.read(path)).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
        )

    rels = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {rel.getAttribute("Id"): rel.getAttribute("Target") for rel in rels}
    shared_strings = [
        get_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    formats = read_elements("xl/styles.xml", "numFmt")
    date_fmts = {
        f.getAttribute("numFmtId")
        for f in formats
        if "yy" in f.getAttribute("formatCode")
    }
    styles = [
        s
        for group in read_elements("xl/styles.xml", "cellXfs")
        for s in group.childNodes
    ]
    settings = read_elements("xl/workbook.xml", "workbookPr")
    is_1904 = any(setting.getAttribute("date1904") == "1" for setting in settings)
    epoch = date(1904, 1, 1) if is_1904 else date(1899, 12, 30)

    for sheet_idx, sheet in enumerate(read_elements("xl/workbook.xml", "sheet")):
        for cell in read_elements(f"xl/{targets[sheet.getAttribute('r:id')]}", "c"):
            cell_type, style, address = (cell.getAttribute(name) for name in "tsr")
            value = (
                ""
                if cell_type == "e"
                else get_text(cell, "t" if cell_type == "inlineStr" else "v")
            )
            if cell_type in ("s", "b"):
                value = (shared_strings if cell_type == "s" else ["FALSE", "TRUE"])[
                    int(value)
                ]
            elif (
                value
                and style
                and styles[int(style)].getAttribute("numFmtId") in {"14", *date_fmts}
            ):
                value = str(epoch + timedelta(int(float(value))))
            if value:
                letters, row = re.fullmatch(r"(\D+)(\d+)", address).groups()
                position = (
                    sheet_idx,
                    int(row) - 1,
                    EXCEL_COLUMN_LETTERS.index(letters),
                )
                yield *position, sheet.getAttribute("name"), value


@cache
def cells_by_file(archive):
    stored_cells = defaultdict(set)
    for cell in read_archive_table(archive, "sheet_cells").to_pylist():
        if cell["cell_text"]:
            columns = ("sheet_idx", "row_idx", "col_idx", "sheet_name", "cell_text")
            stored_cells[cell["file_id"]].add(tuple(cell[name] for name in columns))
    cells = {}
    for upload in read_archive_table(archive, "workbook_files").to_pylist():
        content = upload["content"]
        file_id = upload["file_id"]
        try:
            cells[file_id] = sorted(
                stored_cells[file_id] if content is None else read_xlsx_cells(content)
            )
        except (zipfile.BadZipFile, zlib.error):
            cells[file_id] = []
    return cells


def workbook_cells(archive):
    rows = [
        (file_id, *cell)
        for file_id, cells in cells_by_file(archive).items()
        for cell in cells
    ]
    columns = ["file_id", "sheet_idx", "row_idx", "col_idx", "sheet_name", "cell_text"]
    return pd.DataFrame(rows, columns=columns)


def detect_layout(source, rows):
    def find_column(position, include, exclude=()):
        texts = ((i, text.lower()) for i, text in rows.get(position, {}).items())
        matches = (
            i
            for i, t in texts
            if any(w in t for w in include) and not any(w in t for w in exclude)
        )
        return next(matches, None)

    depth, keywords, column_rules = {
        "margin_debt": (15, [["debit"]], [(["debit"], ())]),
        "naaim": (
            15,
            [["date"], EXPOSURE_KEYWORDS],
            [(EXPOSURE_KEYWORDS, EXPOSURE_EXCLUDE_KEYWORDS)],
        ),
        "aaii_spread": (
            20,
            [["bullish"], ["bearish"]],
            [
                (["bullish"], SHARE_EXCLUDE_KEYWORDS),
                (["bearish"], SHARE_EXCLUDE_KEYWORDS),
            ],
        ),
    }[source]
    headers = [
        pos
        for pos in rows
        if pos[1] < depth and None not in [find_column(pos, k) for k in keywords]
    ]
    headers += [(0, 0)] if source == "naaim" else []
    if not rows or not headers:
        return "no_header" if rows else "unreadable", None, None, None, None
    columns = [find_column(headers[0], *rule) for rule in column_rules]
    if None in columns:
        return "no_column", None, None, None, None
    return ("ok", *headers[0], *columns, None)[:5]


def iter_selected_workbooks(archive):
    for workbook in run_reference_sql(archive, "workbook_pick").to_pylist():
        rows = defaultdict(dict)
        for sheet, row, column, _, text in cells_by_file(archive)[workbook["file_id"]]:
            rows[sheet, row][column] = text
        key = (workbook["market_id"], workbook["source_name"], workbook["file_id"])
        yield key, rows, detect_layout(workbook["source_name"], rows)


def workbook_layouts(archive):
    columns = "market_id source_name file_id status sheet_idx header_row value_col bearish_col"
    rows = [(*key, *layout) for key, _, layout in iter_selected_workbooks(archive)]
    return pd.DataFrame(rows, columns=columns.split())


def workbook_series(archive):
    by_month = defaultdict(list)
    for (
        (market, source, file_id),
        rows,
        (_, sheet, header, value_col, bearish_col),
    ) in iter_selected_workbooks(archive):
        for (sheet_idx, row_idx), cells in rows.items():
            if sheet_idx != sheet or row_idx <= header:
                continue
            text = cells.get(value_col, "")
            value = to_number(
                text.replace(",", "") if source == "margin_debt" else text
            )
            bearish = 0.0 if bearish_col is None else to_number(cells.get(bearish_col))
            if None not in (day := to_date(cells.get(0)), value, bearish):
                by_month[market, source, month_end(day), file_id].append(
                    (day, row_idx, value - bearish)
                )
    rows = []
    for (market, source, month, file_id), records in by_month.items():
        mean = sum(record[-1] for record in records) / len(records)
        value = max(records)[-1] if source == "margin_debt" else mean
        rows.append((market, source, month, value, file_id))
    return pd.DataFrame(
        rows, columns="market_id source_name obs_date obs_value file_id".split()
    )


def workbook_source(archive, source):
    series = workbook_series(archive)
    source_rows = series.loc[
        series.source_name == source, ["market_id", "obs_date", "obs_value"]
    ]
    return source_rows.rename(columns={"obs_value": source})


def side_series_refresh(archive):
    source_cols = ["market_id", "source_name"]
    key_cols = ["market_id", "source_name", "obs_date"]
    pages = html_table_rows(archive)
    layouts = workbook_layouts(archive)
    valid_dfs = [
        pages.query("source_name in ('cape', 'sp500_long')"),
        layouts.query("status == 'ok'"),
    ]
    refreshed_sources = {
        tuple(row) for df in valid_dfs for row in df[source_cols].to_numpy()
    }
    new = {tuple(row[:3]): row[3] for row in workbook_series(archive).to_numpy()}
    for name in ("cape", "sp500_long"):
        new |= {
            (market, name, day): x
            for market, day, x in page_series(archive, name).to_numpy()
        }
    stored = run_reference_sql(archive, "unique_side_values").to_pylist()
    old = {tuple(row[name] for name in key_cols): row["obs_value"] for row in stored}

    def classify_change(key):
        if key[:2] not in refreshed_sources:
            return "kept"
        return (
            "inserted"
            if key not in old
            else "deleted" if key not in new else "replaced"
        )

    merged = {
        key: value for key, value in old.items() if classify_change(key) == "kept"
    } | new
    rows = [
        (*key, old.get(key), merged.get(key), classify_change(key)) for key in old | new
    ]
    return pd.DataFrame(
        rows, columns=[*key_cols, "old_value", "new_value", "change_kind"]
    )


def payload_fault(response):
    if response["http_status"] != 200:
        return "http_error"
    try:
        items = json.loads(response["payload"]).get("observations")
    except (TypeError, ValueError, AttributeError):
        return "bad_json"
    if not isinstance(items, list) or not items:
        return "no_observations"
    days = [item.get("date") if isinstance(item, dict) else None for item in items]
    return (
        None
        if all(day and str(to_date(str(day))) == day for day in days)
        else "bad_date"
    )


def page_fault(page):
    table = FirstTableParser(page["html"])
    return (
        "no_table" if table.rows is None else None if table.data_rows() else "bad_table"
    )


def csv_fault(file):
    header = re.split(
        r"\r?\n", (file["csv_text"] or "").removeprefix("\N{BYTE ORDER MARK}")
    )[0]
    return None if header == f"date,{file['source_name']}" else "bad_header"


def ingest_rejects(archive):
    rows = {
        ("workbook_files", file_id, source, market, layout[0])
        for (market, source, file_id), _, layout in iter_selected_workbooks(archive)
        if layout[0] != "ok"
    }
    for table, id_col, source_col, get_reject_reason in [
        ("api_payloads", "payload_id", "series_id", payload_fault),
        ("source_pages", "page_id", "source_name", page_fault),
        ("csv_files", "csv_id", "source_name", csv_fault),
    ]:
        for row in read_archive_table(archive, table).to_pylist():
            if reason := get_reject_reason(row):
                rows.add(
                    (table, row[id_col], row[source_col], row["market_id"], reason)
                )
    columns = ["source_table", "delivery_id", "source_name", "market_id", "reason"]
    return pd.DataFrame(list(rows), columns=columns)
