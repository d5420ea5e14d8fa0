"""Calendar arithmetic that does not depend on the session's time zone."""


def to_calendar_date(date_expr: str) -> str:
    """Cast a date or a timestamp without time zone to a date."""
    return f"CAST({date_expr} AS DATE)"


def month_end(date_expr: str) -> str:
    """Return the last day of the month; month-end dates are unchanged."""
    return f"last_day({to_calendar_date(date_expr)})"


def format_iso_date(date_expr: str) -> str:
    """Format the date as a yyyy-MM-dd string."""
    return f"CAST({to_calendar_date(date_expr)} AS STRING)"


def month_ends_until(start: str, stop: str) -> str:
    """Return the month ends in ``[start, stop)``, or only ``start`` if ``stop`` is null."""
    n_months = f"coalesce(int(months_between({stop}, {start})), 1)"
    return f"transform(sequence(0, {n_months} - 1), step -> last_day(add_months({start}, step)))"
