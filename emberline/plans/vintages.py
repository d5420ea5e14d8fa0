"""Feed vintages: observation version history and point-in-time month-end values."""

from pyspark.sql import DataFrame

from emberline.functions.arithmetic import finite_or_null
from emberline.functions.dates import month_end, month_ends_until
from emberline.functions.windows import SeriesWindow
from emberline.operators.panels import add_missing_months, last_value_expr
from emberline.operators.relational import aggregate, with_columns, keep_latest
from emberline.operators.splitting import LAST, SUM, split_by_length
from emberline.series import FEED

PUBLICATIONS = SeriesWindow(FEED.columns, "received_at")


def number_versions(messages: DataFrame) -> DataFrame:
    """Deduplicate by observation and arrival time, and number each value change as a version.

    Only changes get a ``version_no`` and a ``valid_to``. Unchanged rows are retained because an
    out-of-order message with an earlier arrival time can turn one of them into a change.
    """

    def flag_changes(df: DataFrame, window: SeriesWindow) -> DataFrame:
        is_first = f"{window.lag('received_at')} IS NULL"
        matches_next = f"obs_value <=> {window.lead('obs_value')}"
        return with_columns(
            df,
            opens=f"{is_first} OR NOT obs_value <=> {window.lag('obs_value')}",
            closed_at=f"if({matches_next}, NULL, {window.lead('received_at')})",
        )

    cleaned = with_columns(
        messages.filter("observed_at IS NOT NULL"),
        obs_value=finite_or_null("obs_value"),
    )
    blocks = split_by_length(cleaned, PUBLICATIONS, latest_by=["obs_id"]).split()
    flagged = blocks.with_windows(flag_changes, back=1, ahead=1)
    numbered = flagged.with_running(SUM, n_opened="int(opens)")
    with_next_change = numbered.reversed().with_running(LAST, next_change="closed_at")
    return with_next_change.rows().selectExpr(
        *messages.columns,
        "CASE WHEN opens THEN int(n_opened) END AS version_no",
        "CASE WHEN opens THEN next_change END AS valid_to",
    )


def select_versions(numbered: DataFrame) -> DataFrame:
    """Select the versions and their validity intervals from the output of ``number_versions``."""
    return numbered.filter("version_no IS NOT NULL").selectExpr(
        *FEED.columns,
        "version_no",
        "obs_value",
        "received_at AS valid_from",
        "valid_to",
    )


def point_in_time_month_ends(messages: DataFrame) -> DataFrame:
    """Return each series' latest value per month end, as known on that date and as known now."""
    return split_by_length(messages, FEED).map(_known_and_final_values).rows()


def _known_and_final_values(messages: DataFrame) -> DataFrame:
    month_window = SeriesWindow(FEED.keys, "month_end")
    exploded = _vintage_spans(messages).selectExpr(
        *FEED.keys,
        "observed_in",
        "reading",
        # An open-ended interval applies from its first month onward, and to final values from
        # its observation month. A closed interval applies only to the months it covers.
        f"""inline(CASE WHEN known_until IS NULL
            THEN array(('lasting' AS role, known_from AS month_end),
                       ('final' AS role, observed_in AS month_end))
            ELSE transform({month_ends_until("known_from", "known_until")},
                           month -> ('passing' AS role, month AS month_end)) END)""",
    )
    per_month = aggregate(
        exploded,
        month_window.columns,
        observed_in="max(observed_in)",
        **{
            role: f"max(reading) FILTER (WHERE role = '{role}')"
            for role in ("lasting", "passing", "final")
        },
    )
    filled = with_columns(
        add_missing_months(per_month, month_window),
        known=f"greatest({month_window.so_far('max(lasting)')}, passing)",
        final=month_window.so_far("max(final)"),
        last_month=month_window.whole("max(observed_in)"),
    )
    return filled.filter("month_end <= last_month").selectExpr(
        *month_window.columns,
        "known.obs_value AS known_value",
        "known.observed_at AS known_observed_at",
        "final.obs_value AS final_value",
        "NOT known.obs_value <=> final.obs_value AS is_hindsight",
    )


def _vintage_spans(messages: DataFrame) -> DataFrame:
    """Return the latest non-null ``reading`` per observation month and validity interval.

    A message is valid from month end ``known_from`` until it is superseded at ``known_until``.
    Only the latest reading in an interval can affect the result, so the number of rows per
    series is bounded by the calendar range.
    """
    vintage_window = SeriesWindow(FEED.columns, "known_from")
    with_known_from = with_columns(
        messages.filter("observed_at IS NOT NULL"),
        known_from=month_end("greatest(observed_at, received_at)"),
    )
    intervals = with_columns(
        keep_latest(with_known_from, vintage_window.columns, ["received_at", "obs_id"]),
        obs_value=finite_or_null("obs_value"),
        observed_in=month_end("observed_at"),
        known_until=vintage_window.lead("known_from"),
    )
    latest = aggregate(
        intervals,
        [*FEED.keys, "observed_in", "known_from", "known_until"],
        obs_value=last_value_expr("obs_value", "observed_at"),
        observed_at="max(observed_at) FILTER (WHERE obs_value IS NOT NULL)",
    )
    return with_columns(
        latest, reading="if(obs_value IS NULL, NULL, struct(observed_at, obs_value))"
    )
