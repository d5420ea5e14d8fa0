"""Test source readers on edge cases. All malformed responses, pages and files are synthetic."""

from datetime import date, datetime
from html import unescape

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from emberline.operators.relational import create_local_table
from emberline.sources import corrections, landing, pages, payloads, workbooks
from emberline.sources.series_csv import scan_series_csv
from emberline.sources.xlsx import CellSelection, _decode_batches, read_cells
from tests.made_up import NOON, make_html_page, xlsx
from tests.support import rows_of, table

VALID_XLSX = xlsx({"S": [["a"]]})
VALID_JSON = '{"observations": [{"date": "2024-01-02", "value": 1.5, "extra": {}}]}'


def test_payload_validation_reports_rejection_reasons(spark):
    expected_reasons = {
        f" {VALID_JSON}\n": None,
        VALID_JSON.replace("1.5", "[1]"): None,
        None: "bad_json",
        "": "bad_json",
        "null": "bad_json",
        f"[{VALID_JSON}]": "bad_json",
        f"{VALID_JSON} junk": "bad_json",
        f"{VALID_JSON}]}}": "bad_json",
        f"{VALID_JSON}, {VALID_JSON}": "bad_json",
        f'{VALID_JSON}],"x":[1': "bad_json",
        f'{VALID_JSON}],"body":[{VALID_JSON}': "bad_json",
        f'{VALID_JSON},{{"seal":"0"}}]}}': "bad_json",
        VALID_JSON[:-1]: "bad_json",
        VALID_JSON.replace('"', "'"): "bad_json",
        "{}": "no_observations",
        '{"observations": null}': "no_observations",
        '{"observations": {"date": "2024-01-02"}}': "no_observations",
        '{"observations": [null]}': "bad_date",
        '{"observations": [1, {"date": "2024-01-02"}]}': "bad_date",
        VALID_JSON.replace("-01-", "-1-"): "bad_date",
    }
    df = table(
        spark,
        "api_payloads",
        [{"http_status": 200, "payload": text} for text in expected_reasons],
    )
    assert (
        dict(payloads.validate_payloads(df).select("payload", "reason").collect())
        == expected_reasons
    )


def test_malformed_envelope_is_retained_as_http_error(spark, tmp_path):
    envelope = '{"payload_id": 1, "http_status": 200, "payload": "{}"}'
    (tmp_path / "a.json").write_text(f"{envelope}\n{envelope[:5]}")
    validated_df = payloads.validate_payloads(
        payloads.read_payloads(spark, str(tmp_path))
    )
    reasons = dict(rows_of(validated_df, "payload", "reason"))
    assert reasons == {'{"pay': "http_error", "{}": "no_observations"}


def test_html_parser_ignores_table_like_markup(spark):
    html = """<script>let t = "<table><tr><td>1<td>2</table>";</script>
        <p title="<!-- <table>"><table-of-contents></table-of-contents>
        <TABLE class=it's><thead><tr><th>Date<th>Value</thead>
        <tr><th>skipped</th><td title='a > b'>x &lt;b&gt; &amp;amp;<td colspan=3>1 < 2<br/>&apos;
        <tr><td></td>
        </table><table><tr><td>a<td>b</table>"""
    df = pages.extract_first_table_rows(
        pages.validate_pages(table(spark, "source_pages", [{"html": html}]))
    )
    assert rows_of(df, "row_no", "date_text", "value_text") == [
        (0, "x <b> &amp;", "1 < 2'"),
        (1, "", None),
    ]


def test_large_page_is_parsed_without_truncation(spark):
    row = f"<tr><td title='{'x' * 50_000}'>{'y ' * 50_000}</td><td>1</td></tr>"
    html = (
        f"<!--{'-' * 100_000}--><table>{'<tr><td>a</td><td>b</td></tr>' * 20_000}{row}"
    )
    df = pages.extract_first_table_rows(
        pages.validate_pages(table(spark, "source_pages", [{"html": html}]))
    )
    assert tuple(df.selectExpr("count(*)", "max(length(date_text))").first()) == (
        20_001,
        99_999,
    )


def test_decodes_xlsx_cell_types():
    row = [
        b'<c r="{}" t="s"><v>0</v></c>',
        b'<c r="{}" t="b"><v>0</v></c>',
        b'<c r="{}" t="e"><f>1/0</f><v>#DIV/0!</v></c>',
        b'<c r="{}" t="str"><f>A1</f><v> kept </v></c>',
        b'<c r="{}" s="2"><v>45351.75</v></c>',
        b'<c r="AB1"><v>1.50E0</v></c>',
        b'<c s="2"><v>1E300</v></c>',
    ]
    shared_strings = [
        "<si><r><t>a&amp;</t></r><r><t>b</t></r><rPh><t>reading aid</t></rPh></si>"
    ]
    cells = list(read_cells(xlsx({"Empty": [], "S": [row]}, shared=shared_strings)))
    assert {cell[:2] + cell[3:4] for cell in cells} == {(1, 0, "S")}
    expected = {
        0: "a&b",
        1: "FALSE",
        3: " kept ",
        4: "2024-02-29",
        27: "1.50E0",
        28: "1E300",
    }
    assert {cell[2]: cell[4] for cell in cells} == expected


@pytest.mark.parametrize(
    ("number_format", "is_1904", "text"),
    [
        ("mmm", False, "2024-02-29"),
        ("[$-409]d/m/yy h:mm", True, "2024-02-29"),
        ("h:mm", False, "45351"),
        ('[Red]0.0 "days"', False, "45351"),
    ],
)
def test_only_date_formatted_cells_are_parsed_as_dates(number_format, is_1904, text):
    content = xlsx({"S": [[date(2024, 2, 29)]]}, is_1904, number_format)
    assert [cell[-1] for cell in read_cells(content)] == [text]


@given(
    st.dictionaries(
        st.integers(0, len(VALID_XLSX) - 1), st.integers(0, 255), min_size=1
    )
)
def test_corrupt_workbook_does_not_block_next_workbook(byte_overrides):
    corrupt_xlsx = bytes(
        byte_overrides.get(i, byte) for i, byte in enumerate(VALID_XLSX)
    )
    batch = pa.record_batch({"file_id": [1, 2], "content": [corrupt_xlsx, VALID_XLSX]})
    last_cell = pa.Table.from_batches(_decode_batches([batch])).to_pylist()[-1]
    assert (last_cell["file_id"], last_cell["cell_text"]) == (2, "a")


def test_large_workbook_is_decoded_atomically_in_bounded_batches(monkeypatch):
    monkeypatch.setattr("emberline.sources.xlsx._BATCH_CELLS", 10)
    rows = [[f"cell {n}"] for n in range(35)]
    corrupt_tail_xlsx = xlsx({"S": [*rows, [b'<c r="{}" t="s"><v>99</v></c>']]})
    batch = pa.record_batch(
        {"file_id": [1, 2], "content": [corrupt_tail_xlsx, xlsx({"S": rows})]}
    )
    output_batches = list(_decode_batches([batch]))
    assert [len(output_batch) for output_batch in output_batches] == [10, 10, 10, 6]
    error_row, *cells = pa.Table.from_batches(output_batches).to_pylist()
    assert error_row["file_id"] == 1 and error_row["error"]
    assert [(cell["file_id"], cell["cell_text"]) for cell in cells] == [
        (2, *row) for row in rows
    ]


@pytest.mark.parametrize("batch_cells", [3, 1000])
def test_decoder_prunes_columns_by_header(monkeypatch, batch_cells):
    monkeypatch.setattr("emberline.sources.xlsx._BATCH_CELLS", batch_cells)
    rows = [["Month", "Cash", "DEBIT"], ["m1", "c1", "d1"], ["m2", "debit", "d2"]]
    xlsx_files = [
        xlsx({"Cover": [["title"], ["note"]], "Data": rows}),
        xlsx({"Deep": [[], [None, "first", "second"]]}),
        xlsx({"Data": [*rows, ["m3", b'<c r="{}" t="s"><v>99</v></c>']]}),
    ]
    batch = pa.record_batch({"file_id": [1, 2, 3], "content": xlsx_files})
    *cells, error_row = pa.Table.from_batches(
        _decode_batches([batch], CellSelection(depth=1, words=("debit",)))
    ).to_pylist()
    expected = ["title", "Month", "Cash", "DEBIT", "m1", "d1", "m2", "d2", "first"]
    assert [cell["cell_text"] for cell in cells] == expected
    assert error_row["file_id"] == 3 and error_row["error"]


def test_filter_does_not_reparse_master_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_text("row_id,market_id,date,vix\n1,7,2024-01-31,20\n")
    filtered_df = scan_series_csv(spark, str(tmp_path)).filter(
        "obs_date IS NOT NULL AND vix > 0"
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("from_csv(")
        == 1
    )


def test_landing_round_trip(spark, tmp_path):
    timestamp = datetime(2018, 11, 4, 0, 30, 0, 7)
    rows = [
        ("", "", -1, NOON, b"a"),
        ("..", "../../x", 2, NOON, b"b"),
        ("7", "_a b+c@d*:%41/" + "é" * 200, 3, timestamp, bytes(range(256))),
        ("_x=y", ".hidden", 4, NOON, None),
        ("empty", "", 5, NOON, b""),
    ]
    root = tmp_path / "land ing"
    landing.write_landed_files(
        create_local_table(spark, rows, landing.LANDED_COLUMNS), str(root)
    )
    assert (
        rows_of(landing.with_file_content(landing.list_landed_files(spark, str(root))))
        == rows
    )
    assert list(tmp_path.iterdir()) == [root]


def test_manually_uploaded_workbooks_are_selected_by_path(spark, tmp_path):
    for path in [
        "7/aaii_2026.xlsx",
        "7/data/aaii 2020.xlsx",
        "7/old/aaii.xlsx",
        "notes/aaii.xlsx",
    ]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(b"x")
    selected_df = workbooks.select_workbooks(
        workbooks.list_workbooks(spark, str(tmp_path))
    )
    selected_rows = rows_of(selected_df, "market_id", "file_path", "n_candidates")
    assert selected_rows == [(7, "data/aaii 2020.xlsx", 2)]


def test_header_only_csv_marks_source_as_present(spark, tmp_path):
    (tmp_path / "cape").mkdir()
    (tmp_path / "cape" / "7.csv").write_text("date,cape\n")
    csv_files_df = corrections.read_corrections(spark, str(tmp_path))
    presence_df = corrections.source_presence(csv_files_df, ["cape", "naaim"])
    assert rows_of(presence_df) == [("cape", 1, True), ("naaim", 0, False)]
    assert corrections.read_corrections(spark, str(tmp_path / "missing")).isEmpty()


def test_unselected_workbooks_are_never_opened(spark, tmp_path):
    (tmp_path / "7").mkdir()
    for name in ("margin_1.xlsx", "margin_2.xlsx", "naaim.xlsx"):
        (tmp_path / "7" / name).write_bytes(name.encode())
    uploads_df = workbooks.list_workbooks(spark, str(tmp_path))
    # Point the unselected files at a missing path so that opening any of them fails.
    location_expr = "if(file_path = 'margin_2.xlsx', location, array(location[0], 'missing')) AS location"
    uploads_df = uploads_df.selectExpr("* EXCEPT (location)", location_expr)
    selected_df = workbooks.select_workbooks(uploads_df, [workbooks.MARGIN_DEBT])
    assert rows_of(workbooks.with_content(selected_df, uploads_df), "content") == [
        (b"margin_2.xlsx",)
    ]


def test_only_cells_with_rare_html_entities_are_decoded_in_python(spark, monkeypatch):
    def decode_with_marker(texts):
        return pa.array(
            [t and f"python:{unescape(t)}" for t in texts.to_pylist()], texts.type
        )

    monkeypatch.setattr(pages, "_decode_rare_entities", decode_with_marker)
    common = [
        "1,234.5",
        "a&amp;lt;b&gt;&dagger;",
        "&#39;&#x2013;&#X2F;&#8224;&#38;amp;",
    ]
    rare = ["&euro;5&amp;", "S&P", "&#150;"]
    pages_df = table(
        spark,
        "source_pages",
        [{"html": make_html_page((text, 1) for text in common + rare)}],
    )
    actual = rows_of(
        pages.extract_first_table_rows(pages.validate_pages(pages_df)),
        "row_no",
        "date_text",
    )
    expected = [*map(unescape, common), *(f"python:{unescape(text)}" for text in rare)]
    assert actual == list(enumerate(expected))


def test_correction_with_unbalanced_quote_is_malformed(spark):
    lines = ['"2024-01-31","12"', '"2024-01-31","12', '"2024-01-31']
    lines += ['2024-01-31,"', '2024-01-31,1"']
    csv_files_df = table(
        spark, "csv_files", [(1, 1, "cape", NOON, "\n".join(["date,cape", *lines]))]
    )
    statuses = [
        status
        for _, status in rows_of(
            corrections.scan_lines(csv_files_df), "line_no", "status"
        )
    ]
    assert statuses == ["ok", *["malformed"] * 4]


@pytest.mark.parametrize(
    "part",
    [
        "date,vix,sp500\n2024-02-29,20,100",
        "date,sp500,vix\n2024-01-31,1x0,20",
        "date,sp500,vix\n2024-01-31,10",
        'date,sp500,vix\n2024-01-31,100,"2',
    ],
    ids=["other header", "bad number", "cut line", "cut quote"],
)
def test_master_read_fails_on_malformed_part_file(spark, tmp_path, part):
    (tmp_path / "a.csv").write_text(
        '\N{BYTE ORDER MARK}date,sp500,vix\r\n2024-01-31,"100",\r\n'
    )
    valid_df = scan_series_csv(spark, str(tmp_path)).filter("obs_date IS NOT NULL")
    assert rows_of(valid_df, "sp500", "vix") == [(100, None)]
    (tmp_path / "b.csv").write_text(part)
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="MALFORMED_RECORD|open quote"
    ):
        scan_series_csv(spark, str(tmp_path)).select("obs_date").collect()
