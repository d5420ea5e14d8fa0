"""Test SQL expression builders against hand-calculated results."""

from datetime import date

import pytest

from emberline.functions import arithmetic, dates, labels, parsing, text
from emberline.functions.windows import SeriesWindow, decline_label, rally_label
from emberline.operators.relational import create_local_table

TIMELINE = SeriesWindow(("key",), "i")
PRICES = [100, 106, 94, 95]
NAN, INF = float("nan"), float("inf")


def evaluate_expr(spark, formula, values, data_type):
    indexed_rows = [(1, i, value) for i, value in enumerate(values)]
    df = create_local_table(spark, indexed_rows, f"key int, i int, x {data_type}")
    return [value for _, value in sorted(df.selectExpr("i", formula).collect())]


@pytest.mark.parametrize(
    ("formula", "values", "expected"),
    [
        (
            arithmetic.finite_or_null("x"),
            [NAN, -INF, None, -1e308],
            [None, None, None, -1e308],
        ),
        (arithmetic.invert("x - 1"), [3, None], [-2, None]),
        (arithmetic.row_mean(["40D", "x", "60D"]), [None, 80], [50, 60]),
        (arithmetic.row_mean(["x", "x"]), [None], [None]),
        (arithmetic.weighted_sum({"40D": 0.25, "x": 0.75}), [None, 80], [None, 70]),
        (arithmetic.round_half_even("x", 1), [68.25, 68.75], [68.2, 68.8]),
        (
            arithmetic.round_denoised("x", 1),
            [68.25000000001, 68.14999999999],
            [68.2, 68.2],
        ),
        (TIMELINE.fill("x"), [None, 1, None, None, 2], [None, 1, 1, 1, 2]),
        (TIMELINE.reversed().fill("x"), [None, 1, None, 2, None], [1, 1, 2, 2, None]),
        (TIMELINE.diff("x", 2), [1, 2, 4, None], [None, None, 3, None]),
        (TIMELINE.growth("x", 1), [2, 3, 0, 5], [None, 0.5, -1, None]),
        (TIMELINE.growth_gap("x", "x * x", 1), [1, 2], [None, -2]),
        (TIMELINE.rolling_mean("x", 2), [1, 3, None, 5, 7], [None, 2, None, None, 6]),
        (TIMELINE.distance_from_mean("x", 2), [1, 3, -3], [None, 0.5, None]),
        (
            rally_label("x", TIMELINE.forward_high("x", 2), 0.05),
            PRICES,
            [1, 0, None, None],
        ),
        (
            decline_label("x", TIMELINE.forward_low("x", 2), 0.05),
            PRICES,
            [1, 1, None, None],
        ),
    ],
)
def test_numeric_expressions(spark, formula, values, expected):
    assert evaluate_expr(spark, formula, values, "double") == expected


@pytest.mark.parametrize(
    ("formula", "cases"),
    [
        (
            labels.regime("x"),
            {None: "", 29.99: "Cold", 30: "Normal", 75: "Overheated", 85: "Extreme"},
        ),
        (labels.regime("x"), {59.96: "Normal", 59.99999999999: "Warm"}),
        (
            labels.band_label("x"),
            {None: None, 59.99999999999: "Normal", 100: "Extreme"},
        ),
        (
            labels.asymmetry_label("x"),
            {
                0.2001: "Strong upside asymmetry",
                0.20: "Mild bullish asymmetry",
                0.05: "Neutral",
                -0.05: "Neutral",
                -0.20: "Mild downside asymmetry",
                -0.2001: "Strong downside asymmetry",
            },
        ),
        (
            labels.format_percent("x"),
            {0.145: "15%", 0.3249: "32%", 1: "100%", None: None},
        ),
        (
            labels.format_percent("x", 1, signed=True),
            {0.0345: "+3.5%", -0.0345: "-3.5%", 0: "+0.0%", -0.0001: "-0.0%"},
        ),
    ],
)
def test_label_expressions(spark, formula, cases):
    assert evaluate_expr(spark, formula, cases, "double") == list(cases.values())


@pytest.mark.parametrize(
    ("formula", "cases"),
    [
        (
            parsing.parse_number("x"),
            {"-1.5": -1.5, "+.5e1": 5, "\N{NO-BREAK SPACE}2.\n": 2},
        ),
        (
            parsing.parse_number("x"),
            dict.fromkeys(
                [None, "", ".", "1,234", "38%", "NaN", "inf", "1d", "1e999", "0x1", "١"]
            ),
        ),
        (parsing.parse_number("x", strip_commas=True), {"1,234": 1234, ",": None}),
        (
            parsing.extract_number("x"),
            {
                "1,234.5 est": 1234.5,
                "-3.2": 3.2,
                "n/a": None,
                "1.2.3": None,
                "approx. 4": None,
            },
        ),
        (
            parsing.parse_date("x"),
            dict.fromkeys(
                ["2024-02-01", "2024-02", "2/1/2024", "FEB 01, 2024"], date(2024, 2, 1)
            ),
        ),
        (
            parsing.parse_date("x"),
            dict.fromkeys(
                ["2023-02-29", "Jan-97", "1/2/97", "2024", "Foo 1, 2024", "0000-01-01"]
            ),
        ),
        (
            parsing.parse_iso_date("x"),
            dict.fromkeys(["2024-1-5", "2024-01-05\n", "2024-01-05T00"]),
        ),
        (
            dates.format_iso_date(dates.month_end("x")),
            {"2024-02-01": "2024-02-29", "2024-02-29": "2024-02-29"},
        ),
        (
            text.collapse_whitespace("x"),
            {"\N{EN SPACE}a \n\N{NO-BREAK SPACE}b ": "a b"},
        ),
        (
            text.keyword_match("x", ["mean", "s&p"], ["8-week", "a.g"]),
            {"MEAN avg": True, "S&P": True, "Mean 8-Week": False, "other": False},
        ),
        ("x = " + text.sql_literal("it's a \\n"), {"it's a \\n": True}),
    ],
)
def test_string_expressions(spark, formula, cases):
    assert evaluate_expr(spark, formula, cases, "string") == list(cases.values())


@pytest.mark.parametrize(
    ("names", "bounds"), [(("a", "b"), (1, 2)), (("a", "b", "c"), (2, 1))]
)
def test_bands_reject_mismatched_or_unsorted_bounds(names, bounds):
    with pytest.raises(ValueError, match="Band"):
        labels.Bands(names, bounds)
