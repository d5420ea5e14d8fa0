"""Window expressions for time series. Offsets are measured in rows, not calendar time."""

from __future__ import annotations

from dataclasses import dataclass, replace

from emberline.functions.arithmetic import relative_change, spread
from emberline.functions.text import sql_literal


@dataclass(frozen=True)
class SeriesWindow:
    """Window spec with partition keys and an ordering column that is unique within each series.

    All expressions over the same window share one shuffle and one sort. Each series is processed
    by a single task, so use them directly only when its length is bounded (e.g. by a calendar).
    Otherwise, use ``operators.splitting``.
    """

    keys: tuple[str, ...]
    time: str
    descending: bool = False

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError(
                "A timeline needs a key; give a lone series a constant one."
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return (*self.keys, self.time)

    def reversed(self) -> SeriesWindow:
        """Return a copy of this window with the sort order reversed."""
        return replace(self, descending=not self.descending)

    def over(self, function: str, frame_bounds: str = "") -> str:
        """Apply ``function`` over this window, with ``ROWS BETWEEN <frame_bounds>`` if given."""
        order_by = f"{self.time} DESC" if self.descending else self.time
        frame = f" ROWS BETWEEN {frame_bounds}" if frame_bounds else ""
        return f"{function} OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {order_by}{frame})"

    def whole(self, aggregate: str) -> str:
        """Apply ``aggregate`` over the entire series."""
        return self.over(aggregate, "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")

    def so_far(self, aggregate: str) -> str:
        """Apply ``aggregate`` cumulatively, up to and including the current row."""
        return self.over(aggregate, "UNBOUNDED PRECEDING AND CURRENT ROW")

    def before(self, aggregate: str) -> str:
        """Apply ``aggregate`` over all preceding rows, excluding the current row."""
        return self.over(aggregate, "UNBOUNDED PRECEDING AND 1 PRECEDING")

    def position(self) -> str:
        """Return the zero-based row index within the series."""
        return f"({self.over('row_number()')} - 1)"

    def fill(self, value: str) -> str:
        """Forward-fill ``value`` with no lookback limit; leading nulls remain null."""
        return self.so_far(f"last({value}, true)")

    def lag(self, value: str, n: int = 1) -> str:
        """Return ``value`` from ``n`` rows before the current row."""
        return self.over(f"lag({value}, {n})")

    def lead(self, value: str, n: int = 1) -> str:
        """Return ``value`` from ``n`` rows after the current row."""
        return self.over(f"lead({value}, {n})")

    def diff(self, value: str, n: int = 1) -> str:
        """Return the difference between ``value`` and its ``n``-row lag."""
        return spread(value, self.lag(value, n))

    def growth(self, value: str, n: int) -> str:
        """Return the relative change in ``value`` over ``n`` rows."""
        return relative_change(value, self.lag(value, n))

    def growth_gap(self, left: str, right: str, n: int) -> str:
        """Return the growth rate of ``left`` minus that of ``right`` over ``n`` rows."""
        return spread(self.growth(left, n), self.growth(right, n))

    def forward_return(self, value: str, n: int) -> str:
        """Return the relative change in ``value`` over the next ``n`` rows."""
        return relative_change(self.lead(value, n), value)

    def rolling_mean(self, value: str, n: int) -> str:
        """Return the mean of the ``n`` values ending at this row, or null if any is missing."""
        return self._of_full_frame(
            "avg", value, f"{n - 1} PRECEDING AND CURRENT ROW", n
        )

    def distance_from_mean(self, value: str, n: int) -> str:
        """Return the deviation of ``value`` from its rolling mean, as a fraction of that mean."""
        return relative_change(value, self.rolling_mean(value, n))

    def forward_high(self, value: str, n: int) -> str:
        """Return the maximum of the next ``n`` values, or null if any is missing."""
        return self._of_full_frame("max", value, f"1 FOLLOWING AND {n} FOLLOWING", n)

    def forward_low(self, value: str, n: int) -> str:
        """Return the minimum of the next ``n`` values, or null if any is missing."""
        return self._of_full_frame("min", value, f"1 FOLLOWING AND {n} FOLLOWING", n)

    def _of_full_frame(
        self, function: str, value: str, frame_bounds: str, n: int
    ) -> str:
        is_full = f"{self.over(f'count({value})', frame_bounds)} = {n}"
        return f"CASE WHEN {is_full} THEN {self.over(f'{function}({value})', frame_bounds)} END"


def rally_label(price: str, high: str, threshold: float) -> str:
    """Return 1.0 if ``high`` is at least ``threshold`` above ``price``, else 0.0; null if unknown."""
    return f"double({relative_change(high, price)} >= {sql_literal(threshold)})"


def decline_label(price: str, low: str, threshold: float) -> str:
    """Return 1.0 if ``low`` is at least ``threshold`` below ``price``, else 0.0; null if unknown."""
    return f"double({relative_change(low, price)} <= {sql_literal(-threshold)})"
