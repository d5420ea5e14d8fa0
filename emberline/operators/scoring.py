"""Composite scores: historical signal percentiles, averaged by pillar and then weighted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.arithmetic import count_present, row_mean, weighted_sum
from emberline.functions.labels import REGIMES, Bands, regime
from emberline.functions.text import sql_literal
from emberline.functions.windows import SeriesWindow
from emberline.operators.percentiles import MIN_PERIODS, panel_percentiles
from emberline.operators.relational import with_columns, explode_cases
from emberline.operators.restatements import last_row_percentiles
from emberline.runtime import repartition_by_keys


@dataclass(frozen=True)
class Pillar:
    """A weighted group of signals: SQL or Column expressions whose high values raise the score."""

    name: str
    weight: float
    signals: Mapping[str, str | Column]


@dataclass(frozen=True)
class ScoreSpec:
    """Definition of a composite score. ``min_periods`` is each signal's warm-up period."""

    pillars: tuple[Pillar, ...]
    min_periods: int = MIN_PERIODS
    bands: Bands = REGIMES
    score_name: str = "score"

    def __post_init__(self) -> None:
        if not self.pillars or not all(pillar.signals for pillar in self.pillars):
            raise ValueError("A score needs a pillar, and every pillar a signal.")
        output_names = [
            *(pillar.name for pillar in self.pillars),
            self.score_name,
            "regime",
        ]
        signal_names = [name for pillar in self.pillars for name in pillar.signals]
        for names in (output_names, signal_names):
            if len(set(names)) < len(names) or not all(
                name.isidentifier() for name in names
            ):
                raise ValueError(
                    f"Names must be distinct plain identifiers: {', '.join(names)}."
                )

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> ScoreSpec:
        """Build a specification from parsed JSON whose keys match this class's fields."""
        fields = {
            **config,
            "pillars": tuple(Pillar(**pillar) for pillar in config["pillars"]),
        }
        if bands := config.get("bands"):
            fields["bands"] = Bands(tuple(bands["names"]), tuple(bands["bounds"]))
        return cls(**fields)

    @property
    def signals(self) -> dict[str, str | Column]:
        """Signal expressions keyed by signal name."""
        return {
            name: signal
            for pillar in self.pillars
            for name, signal in pillar.signals.items()
        }

    @property
    def weights(self) -> dict[str, float]:
        """Pillar weights keyed by pillar name."""
        return {pillar.name: pillar.weight for pillar in self.pillars}


def compute_signals(
    panel_df: DataFrame, signals: Mapping[str, str | Column], keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and one double column per signal.

    Raises ``ValueError`` if a signal references an unresolved column.
    """
    signal_cols = [
        (
            F.expr(f"double({signal}) AS {name}")
            if isinstance(signal, str)
            else signal.cast("double").alias(name)
        )
        for name, signal in signals.items()
    ]
    try:
        return panel_df.select(*keep_cols, *signal_cols)
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        unresolved_col = error.getMessageParameters()["objectName"]
        raise ValueError(
            f"A signal names {unresolved_col}; the panel has {panel_df.columns}."
        ) from error


def pillar_means(
    spec: ScoreSpec, aliases: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build SQL for each pillar's mean signal percentile, applying any signal ``aliases``."""
    aliases = aliases or {}
    return {
        pillar.name: row_mean(
            [f"{aliases.get(name, name)}_pct" for name in pillar.signals]
        )
        for pillar in spec.pillars
    }


def composite_score(
    panel_df: DataFrame,
    window: SeriesWindow,
    spec: ScoreSpec,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute unrounded pillars, score and regime for every row of a panel with unique dates.

    Pillar means ignore signals that are null or still warming up. The score requires every pillar,
    and its weights are never renormalized.
    """
    keep_cols = [*window.columns, *extra_cols]
    signals_df = compute_signals(panel_df, spec.signals, keep_cols)
    ranked_df = panel_percentiles(
        signals_df, window, list(spec.signals), spec.min_periods, keep_cols
    )
    return _combine_pillars(ranked_df, spec, keep_cols)


def latest_score(
    vintages_df: DataFrame,
    vintage_window: SeriesWindow,
    spec: ScoreSpec,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute the composite score for the last row of each vintage from ``get_restated_rows``."""
    partitioned_df = repartition_by_keys(
        vintages_df, n_tasks, *vintage_window.keys[:-1]
    )
    signals_df = compute_signals(
        partitioned_df, spec.signals, [*vintage_window.columns, "is_restated"]
    )
    restated_df = signals_df.filter("is_restated")
    ranked_df = last_row_percentiles(
        restated_df, vintage_window, list(spec.signals), spec.min_periods, n_tasks
    )
    return _combine_pillars(ranked_df, spec, vintage_window.keys)


def _combine_pillars(
    ranked_df: DataFrame, spec: ScoreSpec, keep_cols: Sequence[str]
) -> DataFrame:
    mean_exprs = (f"{expr} AS {name}" for name, expr in pillar_means(spec).items())
    pillars_df = ranked_df.selectExpr(*keep_cols, *mean_exprs)
    scored_df = with_columns(
        pillars_df, **{spec.score_name: weighted_sum(spec.weights)}
    )
    return with_columns(scored_df, regime=regime(spec.score_name, spec.bands))


def score_audit(
    panel_df: DataFrame, window: SeriesWindow, spec: ScoreSpec
) -> DataFrame:
    """Return one row per non-null signal value, with its percentile and score contribution."""
    signals_df = compute_signals(panel_df, spec.signals, window.columns)
    counted_df = with_columns(
        signals_df, **{f"{x}_n": window.so_far(f"count({x})") for x in spec.signals}
    )
    ranked_df = panel_percentiles(
        counted_df, window, list(spec.signals), spec.min_periods
    )
    ranked_counts = {
        f"_ready_{pillar.name}": count_present(
            [f"{name}_pct" for name in pillar.signals]
        )
        for pillar in spec.pillars
    }
    is_scored = " AND ".join(f"{name} > 0" for name in ranked_counts)
    cases = {
        name: {
            "pillar": sql_literal(pillar.name),
            "signal_value": name,
            "n_values": f"{name}_n",
            "percentile": f"{name}_pct",
            "score_points": f"CASE WHEN _is_scored THEN "
            f"{name}_pct * {sql_literal(float(pillar.weight))} / _ready_{pillar.name} END",
        }
        for pillar in spec.pillars
        for name in pillar.signals
    }
    flagged_df = with_columns(
        with_columns(ranked_df, **ranked_counts), _is_scored=is_scored
    )
    return explode_cases(flagged_df, window.columns, "signal_name", cases).filter(
        "signal_value IS NOT NULL"
    )
