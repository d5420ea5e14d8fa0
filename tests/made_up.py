"""A small test archive full of edge cases. All data, including the corrupt files, is synthetic."""

import io
import json
import zipfile
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

import numpy as np
import pandas as pd

from emberline.series import CATALOG, MASTER_SERIES, SIDE_SOURCES

NAN, INF = float("nan"), float("inf")
NOON = datetime(2025, 11, 3, 12)
SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def month_ends(n, end="2025-10-31"):
    return list(pd.date_range(end=end, periods=n, freq="ME").date)


def generate_random_walk(seed, n, start=100.0, step=0.02):
    log_returns = np.random.default_rng(seed).normal(0, step, n)
    return (start * np.exp(log_returns.cumsum())).round(2).tolist()


def make_panel_rows(market, dates, seed, **overrides):
    series = {
        name: generate_random_walk(
            [seed, i], len(dates), 100.0 if i == 0 else 4.0, 0.012 if i == 0 else 0.04
        )
        for i, name in enumerate(MASTER_SERIES)
    }
    return [
        {
            "market_id": market,
            "obs_date": day,
            **{k: v[i] for k, v in series.items()},
            **overrides,
        }
        for i, day in enumerate(dates)
    ]


def add_row_ids(rows):
    return [{**row, "row_id": row_id} for row_id, row in enumerate(rows)]


def monthly_panel():
    base_rows = make_panel_rows(1, month_ends(110), seed=1)
    base_rows[60]["vix"], base_rows[61]["nfci"], base_rows[70]["sp500"] = NAN, INF, 0.0
    base_rows[80]["obs_date"] -= timedelta(9)
    late_row = base_rows.pop(50)
    del base_rows[90]
    return add_row_ids(
        [
            *base_rows,
            *make_panel_rows(2, month_ends(110), seed=1),
            *make_panel_rows(3, month_ends(110), seed=1),
            *make_panel_rows(4, month_ends(95, "2019-06-30"), seed=2),
            *make_panel_rows(5, month_ends(20), seed=3),
            *make_panel_rows(6, month_ends(70), seed=4, nfci=0.0),
            *make_panel_rows(7, month_ends(60), seed=5),
            late_row,
            {**base_rows[55], "vix": 9.0, "baa_spread": None},
            base_rows[56],
            {**base_rows[-1], "obs_date": date(2025, 10, 15)},
            *make_panel_rows(1, [None], seed=6),
            *make_panel_rows(8, [None, None], seed=7),
        ]
    )


def side_series():
    rows = [
        {
            "market_id": market,
            "source_name": source,
            "obs_date": day,
            "obs_value": value,
        }
        for market, sources in {4: ["naaim"], 6: [*SIDE_SOURCES, "put_call"]}.items()
        for i, source in enumerate(sources)
        for day, value in zip(month_ends(130), generate_random_walk([market, i], 130))
    ]
    edge_cases = [
        (7, "cape", None, None),
        (6, "cape", date(2024, 3, 31), NAN),
        (6, "naaim", date(2024, 3, 15), 1.0),
        (6, "margin_debt", date(2023, 3, 31), 0.0),
        (2, "CAPE", date(2024, 3, 31), 1.0),
        (99, "cape", date(2024, 3, 31), 1.0),
        (2, "margin_debt", date(2001, 3, 31), 1.0),
        (2, "margin_debt", date(2020, 12, 31), 1.0),
    ]
    return add_row_ids([*rows, *(dict(zip(rows[0], row)) for row in edge_cases)])


def publications():
    """Build publication records: mostly on time, with some late, provisional, restated or undated."""
    obs_keys = [
        (r["market_id"], s, r["obs_date"])
        for r in monthly_panel()
        for s in MASTER_SERIES
    ]
    obs_keys += [
        (row["market_id"], row["source_name"], row["obs_date"]) for row in side_series()
    ]
    delays = {"consumer_sentiment": 20, "nfci": 45, "margin_debt": 45}
    rows = []
    for i, (market, series, day) in enumerate(
        key for key in obs_keys if key[0] in (1, 6, 7)
    ):
        observed_at = datetime.combine(day or date(2025, 1, 31), datetime.max.time())
        published_at = observed_at + timedelta(delays.get(series, -3 * (i % 2)))
        if series == "sp500_long":
            published_at = max(published_at, datetime(2024, 10, 1))
        if series in ("nfci", "cape") and i % 2:
            rows.append((market, series, day, published_at, float(i % 13)))
            published_at += timedelta(30 * (i % 5))
        rows.append(
            (
                market,
                series,
                day,
                None if i % 101 == 0 else published_at,
                [None, NAN][i % 2],
            )
        )
    rows.append((6, "VIX", date(2024, 3, 31), datetime(2024, 4, 1), 1.0))
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[:50]


def daily_panel():
    def make_dates(n, freq="B"):
        return list(pd.date_range(end="2025-10-24", periods=n, freq=freq).date)

    long_history = make_panel_rows(1, make_dates(560, "5D"), seed=11)
    long_history[100]["sp500"], long_history[101]["vix"], long_history[-64]["sp500"] = (
        0.0,
        NAN,
        0.0,
    )
    return add_row_ids(
        [
            *long_history,
            *make_panel_rows(2, make_dates(520, "5D"), seed=12, baa_spread=None),
            *make_panel_rows(3, make_dates(330), seed=13, nfci=0.37),
            *make_panel_rows(4, make_dates(200), seed=14, sp500=100.0),
            *make_panel_rows(5, make_dates(130), seed=15),
            *make_panel_rows(6, make_dates(1), seed=16),
            *make_panel_rows(7, make_dates(150), seed=17, vix=None),
            *make_panel_rows(8, make_dates(5), seed=18, sp500=None),
            {**long_history[300], "vix": 7.0, "nfci": -INF},
            {**long_history[-5], "sp500": 90.0},
            *make_panel_rows(1, [None], seed=19),
        ]
    )


def make_message(
    obs_id, market, series, observed_at, value, delay=timedelta(minutes=5)
):
    return obs_id, market, series, observed_at, value, (observed_at or NOON) + delay


def observations():
    start, rows = datetime(2018, 9, 3, 0, 30), []
    for market, series, n, interval_hours in [
        (1, "SP500", 400, 7),
        (1, "DGS10", 60, 24),
        (1, "DGS2", 90, 12),
        (2, "SP500", 80, 24),
        (2, "dgs10", 5, 24),
        (3, "UMCSENT", 4, 24 * 70),
    ]:
        values = generate_random_walk(
            [market, n], n, 100.0 if series == "SP500" else 0.3, 0.01
        )
        for i, value in enumerate(values):
            observed_at = start + timedelta(hours=i * interval_hours)
            rows.append(make_message(len(rows), market, series, observed_at, value))
    revisions = [
        (10, None, 40),
        (10, 5.0, 80),
        (11, NAN, 1),
        (50, 0.0, 2),
        (51, INF, 2),
    ]
    revisions += [
        (95, None, 45),
        (399, None, 70),
        (410, None, 3),
        (411, 9.0, 3),
        (411, 8.0, 3),
    ]
    for i, value, delay_days in revisions:
        rows.append(
            make_message(len(rows), *rows[i][1:4], value, timedelta(delay_days))
        )
    edge_cases = [
        make_message(9000, 4, "VIXCLS", None, 1.0),
        make_message(9001, 4, "VIXCLS", start, None),
        make_message(9002, 4, "NFCI", datetime(1989, 12, 31, 23), -0.0),
        make_message(9003, 5, "T10YIE", start, 2.0, timedelta(seconds=-1.5)),
        make_message(9004, 5, "BAA10Y", start, 2.0, timedelta(hours=24)),
    ]
    return [*rows, *edge_cases, *rows[:20], rows[-1], edge_cases[0]]


def make_json_response(items):
    return json.dumps(
        {"observations": [{"date": str(d), "value": v} for d, v in items]}
    )


def api_payloads():
    weeks = pd.date_range(end="2025-10-24", periods=280, freq="7D").date
    responses = [
        (
            1,
            code,
            200,
            make_json_response(
                zip(
                    weeks,
                    map(str, generate_random_walk([21, i], len(weeks), step=0.012)),
                )
            ),
        )
        for i, code in enumerate(CATALOG)
    ]
    dirty_values = [".", "", None, 3.5, " 2e1 ", "NaN", "1d", "1,204.5", "1e999", "-.5"]
    responses += [
        (1, "SP500", 500, make_json_response([("2025-10-24", "1")])),
        (1, "DGS2", None, None),
        (
            2,
            "DGS2",
            200,
            make_json_response(
                (date(2025, 10, 15 + i), v) for i, v in enumerate(dirty_values)
            ),
        ),
        (
            2,
            "DGS10",
            200,
            make_json_response(
                [("1989-12-31", 1), ("2025-06-02", 2), ("2025-06-02", 3)]
            ),
        ),
        (
            9,
            "NFCI",
            200,
            make_json_response([("2025-01-03", "1"), ("2025-01-10", "2")]),
        ),
        (9, "NFCI", 200, make_json_response([("2025-01-03", ".")])),
        (9, "FRTIDX", 200, make_json_response([("2025-01-03", "1")])),
        (
            9,
            "SP500",
            200,
            make_json_response([("2025-01-03", "1"), ("2025-02-30", "2")]),
        ),
        (9, "SP500", 200, make_json_response([("2025-01-03", "1")])[:-5]),
        (9, "SP500", 200, make_json_response([])),
    ]
    rows = [
        (i, m, code, NOON, status, body)
        for i, (m, code, status, body) in enumerate(responses)
    ]
    return [*rows, rows[0], rows[-1]]


def make_html_page(rows):
    rows_html = "".join(
        "<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows
    )
    return (
        f"<html><table><tr><th>Date</th><th>Value</th></tr>{rows_html}</table></html>"
    )


def source_pages():
    history = [
        (f"{d:%b} 1, {d.year}", v)
        for d, v in zip(month_ends(70), generate_random_walk(31, 70))
    ]
    dirty_rows = [
        ("nov 3, 2025", "&#x2002;1,234.5 <i>est</i>"),
        ("11/1/2025", "7"),
        ("2025-10", "-3.2"),
        ("2025-10-01", "4"),
        ("2025-09-01", "1.2.3"),
        ("Feb 30, 2025", "5"),
        ("2025-08-01",),
    ]
    pages = [
        (1, "cape", make_html_page(history[:5])),
        (1, "cape", make_html_page(history)),
        (1, "cape", make_html_page([("2025-10-01", 1, 2)])),
        (
            2,
            "sp500_long",
            f"<!-- {make_html_page(history)} -->{make_html_page(dirty_rows).replace('td>', 'TD>')}",
        ),
        (2, "cape", None),
        (3, "cape", ""),
        (3, "_other/..", make_html_page(dirty_rows)),
    ]
    return [
        (i, market, source, NOON, html)
        for i, (market, source, html) in enumerate(pages)
    ]


def xlsx(sheets, is_1904=False, number_format="yyyy\\-mm", shared=()):
    """Build an XLSX file from a mapping of sheet name to rows. Bytes values are raw cell XML."""

    def render_cell(address, value):
        if isinstance(value, bytes):
            return value.decode().format(address)
        if isinstance(value, date):
            serial = (
                value - (date(1904, 1, 1) if is_1904 else date(1899, 12, 30))
            ).days
            return f'<c r="{address}" s="1"><v>{serial}</v></c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_sheet(rows):
        row_elements = (
            f'<row r="{r}">{"".join(render_cell(f"{c}{r}", v) for c, v in zip("ABCDEFGH", row))}</row>'
            for r, row in enumerate(rows, 1)
        )
        return f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{''.join(row_elements)}</sheetData></worksheet>"

    parts = {
        f"worksheets/sheet{len(sheets) - i}.xml": ("worksheet", render_sheet(rows))
        for i, rows in enumerate(sheets.values())
    }
    custom_formats = f'<numFmts><numFmt numFmtId="164" formatCode={quoteattr(number_format)}/></numFmts>'
    styles = (
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/></cellXfs>'
    )
    parts["styles.xml"] = (
        "styles",
        f"<styleSheet {SPREADSHEET_XMLNS}>{custom_formats}{styles}</styleSheet>",
    )
    parts["sharedStrings.xml"] = (
        "sharedStrings",
        f"<sst {SPREADSHEET_XMLNS}>{''.join(shared)}</sst>",
    )
    relationships = "".join(
        f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{part_type}" Target="{path}"/>'
        for i, (path, (part_type, _)) in enumerate(parts.items())
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    workbook_xml = (
        f'<workbookPr date1904="{int(is_1904)}"/><sheets>{sheets_xml}</sheets>'
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.writestr(
            "xl/workbook.xml",
            f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">{workbook_xml}</workbook>',
        )
        package.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        for path, (_, text) in parts.items():
            package.writestr(f"xl/{path}", text)
    return buffer.getvalue()


def workbook_files():
    margin = [["Members' copy"], [], ["Month", "Cash", "DEBIT total", "Debit share"]]
    margin += [
        [day, 1, value]
        for day, value in zip(month_ends(60), generate_random_walk(41, 60))
    ]
    margin += [["2025-10-31", 1, "1,234"], ["2025-10-02", 1, 5], ["† restated", 1, 9]]
    exposure = [["Week", "Median exposure", "Mean"]]
    exposure += [[date(2025, 9, 3), 1, -10], ["9/3/2025", 1, 20]]
    exposure += [["Sep 10, 2025", 1, "38%"], ["2025-11-05", 1, "\N{NO-BREAK SPACE}7.5"]]
    workbooks = [
        (
            1,
            "manual/Margin_Debt.xlsx",
            xlsx({"Cover": [["Read & note"]], "Data": margin}),
        ),
        (1, "manual/zz_margin_debt.xlsx", xlsx({"Data": margin[:5]})),
        (1, "_naaim übersicht+1.xlsx", xlsx({"Poll": exposure}, is_1904=True)),
        (1, "data/aaii.xls", None),
        (1, "data/sub/aaii.xlsx", xlsx({"Data": margin})),
        (2, "margin naaim aaii.xlsx", xlsx({"Data": margin[:4]})),
        (2, "margin naaim aaii.xlsx", xlsx({"Data": margin[:6]})),
        (3, "margin.xlsx", xlsx({"Data": margin})),
        (3, "margin2.xlsx", xlsx({"Data": margin})[:200]),
        (3, "naaim.xlsx", b""),
        (3, "aaii.xls", None),
        (4, "margin.xlsx", xlsx({"Data": [[]] * 13 + margin})),
        (4, "manual/.naaim.xlsx", xlsx({"Poll": exposure})),
        (4, "../" + "é" * 150 + "@naaim.XLSX", xlsx({"Poll": exposure})),
    ]
    return [
        (i, market, path, NOON, content)
        for i, (market, path, content) in enumerate(workbooks)
    ]


def sheet_cells():
    poll = [
        ["Week of", "Bullish 8-week Mov Avg", "Bullish", "Bearish"],
        ["2025-09-04", "0.9", "0.4", "0.1"],
        ["2025-09-11", "0.9", "0.5", None],
        ["2025-09-18", "", " 0.3 ", "0.2"],
        ["All periods", "1,050", "NaN", "."],
    ]
    cells = [
        (3, 0, "Poll", r, c, text)
        for r, row in enumerate(poll)
        for c, text in enumerate(row)
    ]
    return [
        *cells,
        *cells[4:8],
        (0, 0, "Stray", 0, 0, "Debit"),
        (77, 0, "Orphan", 0, 0, "x"),
    ]


def csv_files():
    lines = [
        "2024-01-31,55",
        "",
        '"2024-02-29"," 6e1 "',
        "2024-03-31,",
        "2024-01-31,56",
    ]
    lines += [
        "2024-02-30,1",
        "2024-04-30,n/a",
        "2024-05-31",
        "2024-06-30,1,2",
        '2024-07-31,"1,5"',
    ]
    files = [
        (6, "cape", "\N{BYTE ORDER MARK}date,cape\r\n" + "\r\n".join(lines)),
        (6, "cape", "date,cape\n2024-02-29,61\n"),
        (2, "cape", "date,cape\n2024-02-29,20\n"),
        (3, "cape", "date,cape"),
        (3, "naaim", "when;level\n2024-02-29,20"),
        (3, "naaim", None),
    ]
    return [
        (i, market, source, NOON, text)
        for i, (market, source, text) in enumerate(files)
    ]


def make_tables():
    builders = [observations, daily_panel, monthly_panel, side_series, api_payloads]
    builders += [source_pages, workbook_files, sheet_cells, csv_files, publications]
    return {
        "markets": [
            (1, "Ål, Ltd", "North", 1),
            (2, "Ål, Ltd", None, 1),
            (3, None, "North", None),
        ],
        "series_catalog": list(CATALOG.items()),
        **{builder.__name__: builder() for builder in builders},
    }
