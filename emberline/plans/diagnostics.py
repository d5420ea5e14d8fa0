"""Heat score diagnostics: change attribution, weight and source sensitivity, and staleness."""

from pyspark.sql import DataFrame

from emberline.functions.arithmetic import weighted_sum
from emberline.functions.labels import regime
from emberline.functions.text import sql_literal
from emberline.operators.percentiles import panel_percentiles
from emberline.operators.relational import aggregate, with_columns, explode_cases
from emberline.operators.scoring import compute_signals, pillar_means
from emberline.plans.heat import HEAT, PILLARS, build_heat_spec, filter_scored
from emberline.series import MASTER_SERIES, PANEL, SIDE_SOURCES


def change_attribution(scores_df: DataFrame) -> DataFrame:
    """Break each monthly score change into pillar contributions and identify the main driver."""
    contributions = {
        f"{name}_points": f"{sql_literal(weight)} * {PANEL.diff(name)}"
        for name, weight in HEAT.weights.items()
    }
    changes_df = with_columns(
        scores_df,
        previous_date=PANEL.lag("obs_date"),
        score_change=PANEL.diff("heat_score"),
        **contributions,
    ).filter("score_change IS NOT NULL")
    with_largest_df = with_columns(
        changes_df,
        largest=f"greatest({', '.join(f'abs({name})' for name in contributions)})",
    )
    when_clauses = " ".join(
        f"WHEN abs({p}_points) >= largest - 1e-9 THEN '{p}'" for p in PILLARS
    )
    return with_largest_df.selectExpr(
        *PANEL.columns,
        "previous_date",
        "score_change",
        *contributions,
        f"CASE {when_clauses} END AS main_driver",
    )


def weight_scenarios() -> dict[str, dict[str, float]]:
    """Return an equal-weight scenario and a renormalized leave-one-out scenario per pillar."""
    scenarios = {"equal": dict.fromkeys(PILLARS, 1 / len(PILLARS))}
    for excluded in PILLARS:
        remaining = {
            name: weight for name, weight in HEAT.weights.items() if name != excluded
        }
        total = sum(remaining.values())
        scenarios[f"without_{excluded}"] = {
            name: weight / total for name, weight in remaining.items()
        }
    return scenarios


def weight_sensitivity(scores_df: DataFrame) -> DataFrame:
    """Summarize score shifts and regime changes for each market and weight scenario."""
    cases = {
        name: {"score": weighted_sum(weights)}
        for name, weights in weight_scenarios().items()
    }
    return aggregate(
        explode_cases(
            filter_scored(scores_df),
            [*PANEL.columns, "heat_score", "regime"],
            "scenario",
            cases,
        ),
        ["market_id", "scenario"],
        n_scored="count(*)",
        mean_shift="avg(abs(score - heat_score))",
        max_shift="max(abs(score - heat_score))",
        n_regime_changes=f"count_if({regime('score')} != regime)",
        latest_score="max_by(score, obs_date)",
    )


def source_ablation(inputs_df: DataFrame) -> DataFrame:
    """Compare each market's score history with and without each of its side sources.

    Most signals are the same in all six scenarios, so each distinct expression is ranked only once.
    """
    specs = {
        "all": HEAT,
        **{source: build_heat_spec(without=source) for source in SIDE_SOURCES},
    }
    distinct_exprs = dict.fromkeys(
        expr for spec in specs.values() for expr in spec.signals.values()
    )
    alias_by_expr = {expr: f"signal_{i}" for i, expr in enumerate(distinct_exprs)}
    keep_cols = [*PANEL.columns, *(f"has_{source}" for source in SIDE_SOURCES)]
    signals_df = compute_signals(
        inputs_df, {name: expr for expr, name in alias_by_expr.items()}, keep_cols
    )
    ranked_df = panel_percentiles(
        signals_df, PANEL, list(alias_by_expr.values()), HEAT.min_periods, keep_cols
    )

    def build_score_expr(scenario: str) -> str:
        spec = specs[scenario]
        mean_exprs = pillar_means(
            spec, {name: alias_by_expr[expr] for name, expr in spec.signals.items()}
        )
        return weighted_sum(
            {mean_exprs[name]: weight for name, weight in spec.weights.items()}
        )

    scores_df = ranked_df.selectExpr(
        *keep_cols, *(f"{build_score_expr(name)} AS score_{name}" for name in specs)
    )
    cases = {
        s: {"has_source": f"has_{s}", "without": f"score_{s}"} for s in SIDE_SOURCES
    }
    return aggregate(
        explode_cases(
            scores_df, [*PANEL.columns, "score_all"], "source_name", cases
        ).filter("has_source"),
        ["market_id", "source_name"],
        n_scored_with="count(score_all)",
        n_scored_without="count(without)",
        mean_shift="avg(abs(without - score_all))",
        max_shift="max(abs(without - score_all))",
        latest_score_without="max_by(without, obs_date)",
    )


def stale_inputs(spine_df: DataFrame) -> DataFrame:
    """Report staleness and forward-fill counts per market and input of the unfilled spine."""
    input_cols = (*MASTER_SERIES, *SIDE_SOURCES)
    age_exprs = {
        name: f"row_no - {PANEL.fill(f'if({name} IS NULL, NULL, row_no)')}"
        for name in input_cols
    }
    ages_df = with_columns(
        with_columns(spine_df, row_no=f"bigint({PANEL.position()})"), **age_exprs
    )
    return aggregate(
        explode_cases(
            ages_df,
            PANEL.columns,
            "series_name",
            {name: {"age": name} for name in input_cols},
        ),
        ["market_id", "series_name"],
        as_of="max(obs_date)",
        last_fresh_date="max(obs_date) FILTER (WHERE age = 0)",
        stale_rows="max_by(age, obs_date)",
        n_filled="count_if(age > 0)",
        longest_fill="coalesce(max(age), 0)",
    )
