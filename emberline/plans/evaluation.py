"""Out-of-sample evaluation of the tactical models."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from emberline.functions.arithmetic import all_present
from emberline.functions.dates import month_end
from emberline.functions.text import select_option, sql_literal, sql_literals
from emberline.functions.windows import SeriesWindow
from emberline.operators.logistic import (
    build_fit_request,
    fit_requested_models,
    probability,
)
from emberline.operators.numbering import roc_auc
from emberline.operators.panels import select_series_by_history
from emberline.operators.permutation import BarrierModel, permutation_aucs
from emberline.operators.relational import (
    aggregate,
    with_columns,
    explode_cases,
    create_local_table,
    union_all,
)
from emberline.plans.features import (
    BASE_FEATURES,
    FEATURES,
    IS_TRAINING,
    TACTICAL,
    TARGETS,
    TacticalSpec,
    build_candidate_features,
    tactical_features,
)
from emberline.plans.tactical import (
    target_probability_aggs,
    final_fit_request,
    fit_markets,
    fold_fit_requests,
)
from emberline.runtime import materialize
from emberline.series import CREDIT_SERIES, PANEL

MODEL_KEY = ("market_id", "target")


def summarize_folds(features: DataFrame, spec: TacticalSpec = TACTICAL) -> DataFrame:
    """Return the sizes, dates and per-target usability flags of each market's folds."""
    numbered = with_columns(
        features.filter(IS_TRAINING),
        n_later=f"{PANEL.whole('count(*)')} - {PANEL.position()} - 1",
        size=f"{PANEL.whole('count(*)')} DIV {spec.n_folds + 1}",
    )
    # Rows used only for training are assigned to fold -1.
    fold_expr = f"int(greatest({spec.n_folds - 1} - n_later DIV size, -1))"
    fold_stats = aggregate(
        with_columns(numbered.filter("size > 0"), fold=fold_expr),
        ["market_id", "fold"],
        n="count(*)",
        test_start="min(obs_date)",
        test_end="max(obs_date)",
        **{target: f"sum({target})" for target in TARGETS},
    )
    window = SeriesWindow(PANEL.keys, "fold")
    n_train = window.before("sum(n)")
    usable_exprs = (
        f"{t} BETWEEN 1 AND n - 1 AND {window.before(f'sum({t})')} BETWEEN 1 AND {n_train} - 1 "
        f"AS {t}_usable"
        for t in TARGETS
    )
    return fold_stats.selectExpr(
        *window.columns,
        f"{n_train} AS n_train",
        "n AS n_test",
        f"{window.lag('test_end')} AS train_end",
        "test_start",
        "test_end",
        *usable_exprs,
    ).filter("fold >= 0")


def predict_out_of_fold(
    features: DataFrame, spec: TacticalSpec = TACTICAL
) -> DataFrame:
    """Return the label and predicted probability for each test day of every usable fold."""
    fits = fit_markets(features, [fold_fit_requests(spec)], with_predictions=True)
    predictions = fits.selectExpr(*MODEL_KEY, "fold", "inline(predictions)")
    return predictions.select(*MODEL_KEY, "obs_date", "fold", "label", "probability")


def walk_forward_auc(features: DataFrame, spec: TacticalSpec = TACTICAL) -> DataFrame:
    """Return the usable fold count and the mean, min and max AUC per market and target."""
    # The final fit has no AUC, but ensures a row for markets with too little history for folds.
    fits = fit_markets(features, [final_fit_request(spec), fold_fit_requests(spec)])
    return aggregate(
        fits,
        MODEL_KEY,
        n_folds="int(count(auc))",
        mean_auc="avg(auc)",
        min_auc="min(auc)",
        max_auc="max(auc)",
    )


def purged_auc(features: DataFrame, spec: TacticalSpec = TACTICAL) -> DataFrame:
    """Compare mean AUC with and without training rows whose labels overlap the test period."""
    purged_requests = fold_fit_requests(spec, "purged", purge=spec.barrier.horizon)
    comparison = aggregate(
        fit_markets(
            features,
            [
                final_fit_request(spec),
                fold_fit_requests(spec, "plain"),
                purged_requests,
            ],
        ),
        MODEL_KEY,
        n_folds="int(count(auc) FILTER (WHERE variant = 'purged'))",
        plain_auc="avg(auc) FILTER (WHERE variant = 'plain')",
        purged_auc="avg(auc) FILTER (WHERE variant = 'purged')",
    )
    return with_columns(comparison, optimism="plain_auc - purged_auc")


def _variant_aucs(features: DataFrame, requests: Sequence[str]) -> DataFrame:
    """Return ``n_folds`` and ``mean_auc`` per model and variant, partitioned by model."""
    fold_aucs = (
        fit_markets(features, requests)
        .filter("auc IS NOT NULL")
        .repartition(*MODEL_KEY)
    )
    return aggregate(
        fold_aucs, [*MODEL_KEY, "variant"], n_folds="int(count(*))", mean_auc="avg(auc)"
    )


def regularization_search(
    features: DataFrame,
    c_values: Sequence[float] = (0.005, 0.05, 0.5, 5),
    spec: TacticalSpec = TACTICAL,
) -> DataFrame:
    """Compute mean AUC per ``c`` and flag the best. Ties go to the strongest regularization."""
    aucs = _variant_aucs(
        features, [fold_fit_requests(replace(spec, c=c), str(c)) for c in c_values]
    )
    window = SeriesWindow(MODEL_KEY, "double(variant)")
    flagged = with_columns(
        aucs, is_top=f"mean_auc >= {window.whole('max(mean_auc)')} - 1e-9"
    )
    return flagged.selectExpr(
        *MODEL_KEY,
        "variant AS c_value",
        "n_folds",
        "mean_auc",
        f"is_top AND {window.so_far('count_if(is_top)')} = 1 AS is_best",
    )


def feature_ablation(features: DataFrame, spec: TacticalSpec = TACTICAL) -> DataFrame:
    """Compute the drop in mean AUC when each model is refitted with one feature left out."""
    ablation_requests = [
        fold_fit_requests(spec, name, without=name) for name in FEATURES
    ]
    aucs = _variant_aucs(
        features, [fold_fit_requests(spec, "full"), *ablation_requests]
    )
    full_auc = SeriesWindow(MODEL_KEY, "variant").whole(
        "max(CASE WHEN variant = 'full' THEN mean_auc END)"
    )
    comparison = with_columns(aucs, full_auc=full_auc).filter("variant != 'full'")
    return comparison.selectExpr(
        *MODEL_KEY,
        "variant AS feature",
        "full_auc",
        "mean_auc AS reduced_auc",
        "full_auc - mean_auc AS auc_loss",
    )


def single_feature_auc(features: DataFrame) -> DataFrame:
    """Compute each raw feature's univariate AUC for each target, pooled across markets."""
    # An all-null row does not affect the AUC, but keeps every feature listed for empty input.
    padded = union_all(
        [features, create_local_table(features.sparkSession, [[None]], "rally double")]
    )
    unpivoted = explode_cases(
        padded, TARGETS, "feature", {name: {"value": name} for name in FEATURES}
    )
    aucs = roc_auc(unpivoted, ["feature"], "value", TARGETS)
    return aucs.select("target", "feature", "n_positive", "n_negative", "auc")


def calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare predicted probabilities with observed event rates per target and equal-width bin."""
    return aggregate(
        with_columns(
            predictions,
            bin_no=f"int(least(floor(probability * {n_bins}), {n_bins - 1}))",
        ),
        ["target", "bin_no"],
        n_rows="count(*)",
        mean_probability="avg(probability)",
        event_rate="avg(label)",
        brier_score="avg(pow(probability - label, 2))",
    )


def auc_intervals(
    daily: DataFrame,
    confidence: float = 0.95,
    n_permutations: int = 79,
    seed: int = 0,
    spec: TacticalSpec = TACTICAL,
) -> DataFrame:
    """Compute a confidence interval and permutation test for each non-null walk-forward AUC.

    The full validation is repeated on permuted returns to build a null distribution. Its median,
    ``luck_auc``, exceeds 0.5 because momentum and labels derive from the same price path, and its
    spread gives ``std_error`` and the interval. ``verdict`` is 'skill' if the interval is above
    ``luck_auc``, 'inverted' if below and 'inconclusive' otherwise. ``p_value`` is the fraction of
    permutations, including the observed order, with at least the observed AUC. If the test days
    span fewer than two horizons (``n_blocks``), or too few permutations have a usable fold, the
    verdict is 'too_short' and the interval is null.
    """
    features = materialize(tactical_features(daily, spec, keep=["sp500"]))
    non_price_features = [name for name in FEATURES if name != "sp_3m_mom"]
    model = BarrierModel(
        "sp500", non_price_features, IS_TRAINING, spec.barrier, spec.c, spec.n_folds
    )
    fold_sizes = aggregate(
        features, PANEL.keys, size=f"count_if({IS_TRAINING}) DIV {spec.n_folds + 1}"
    )
    observed = (
        walk_forward_auc(features, spec)
        .filter("n_folds > 0")
        .join(fold_sizes, "market_id")
    )
    observed = materialize(
        with_columns(observed, n_blocks=f"n_folds * size / {spec.barrier.horizon}")
    )
    testable = features.join(observed.filter("n_blocks >= 2"), "market_id", "left_semi")
    permuted_aucs = permutation_aucs(testable, PANEL, model, n_permutations, seed)

    # Under the null hypothesis, P(observed AUC > r-th highest of n permutations) = r / (n + 1).
    rank = f"int((size(lucky_aucs) + 1) * {sql_literal((1 - confidence) / 2)} + 1e-9)"
    ranked = with_columns(
        observed.join(permuted_aucs, list(MODEL_KEY), "left"), rank=f"nullif({rank}, 0)"
    )
    masked = with_columns(
        ranked, lucky="if(n_blocks >= 2 AND rank > 0, lucky_aucs, NULL)"
    )
    with_median = with_columns(masked, luck_auc="lucky[size(lucky) DIV 2]")
    sum_of_squares = (
        "aggregate(lucky, 0D, (total, auc) -> total + pow(auc - luck_auc, 2))"
    )
    ci_low = "mean_auc - (element_at(lucky, -rank) - luck_auc)"
    ci_high = "mean_auc + (luck_auc - element_at(lucky, rank))"
    intervals = with_median.selectExpr(
        *MODEL_KEY,
        "n_folds",
        "n_blocks",
        "mean_auc",
        "luck_auc",
        f"sqrt({sum_of_squares} / size(lucky)) AS std_error",
        f"if({ci_low} < 0, 0, {ci_low}) AS ci_low",
        f"if({ci_high} > 1, 1, {ci_high}) AS ci_high",
        "(size(filter(lucky, auc -> auc >= mean_auc)) + 1) / (size(lucky) + 1) AS p_value",
    )
    verdict = """CASE WHEN luck_auc IS NULL THEN 'too_short'
        WHEN ci_low > luck_auc + 1e-12 THEN 'skill' WHEN ci_high < luck_auc - 1e-12 THEN 'inverted'
        ELSE 'inconclusive' END"""
    return with_columns(intervals, verdict=verdict)


def monthly_refit_backtest(
    daily: DataFrame, spec: TacticalSpec = TACTICAL, days_per_task: int = 2500
) -> DataFrame:
    """Refit on each month's last day and return predicted probabilities with realized labels.

    To avoid look-ahead bias, each run selects the credit series from the history available at
    the time and excludes the last horizon of rows from training, as their labels are not yet known.
    """
    feature_sets = {
        series: (*BASE_FEATURES, series, f"{series}_chg") for series in CREDIT_SERIES
    }
    feature_cols = list(
        dict.fromkeys(name for names in feature_sets.values() for name in names)
    )

    def labelled_count_expr(names: Sequence[str]) -> str:
        labelled_frame = f"UNBOUNDED PRECEDING AND {spec.barrier.horizon} PRECEDING"
        return PANEL.over(
            f"count_if({all_present([*names, *TARGETS])})", labelled_frame
        )

    def build_request(names: Sequence[str]) -> str:
        return f"array({build_fit_request(f'array({sql_literals(names)})', labelled_count_expr(names), spec.c)})"

    # After forward filling, the latest row with all base features also has the credit features.
    complete_features = f"CASE WHEN {all_present(BASE_FEATURES)} THEN struct({', '.join(feature_cols)}) END"
    features = with_columns(
        build_candidate_features(daily, spec),
        credit_series=select_series_by_history(
            PANEL, CREDIT_SERIES, spec.min_credit_years, True
        ),
        latest=PANEL.fill(complete_features),
        is_run=f"NOT {month_end('obs_date')} <=> {month_end(PANEL.lead('obs_date'))}",
    )
    series_requests = {
        series: build_request(names) for series, names in feature_sets.items()
    }
    requests = f"if(is_run, {select_option('credit_series', series_requests, build_request(BASE_FEATURES))}, NULL)"
    # Cost is quadratic in a market's history length, so its runs are split into chunks of days.
    # Each chunk gets a copy of all preceding rows, but requests fits only for its own run dates.
    chunk_id = f"{PANEL.position()} DIV {days_per_task}"
    last_chunk_id = f"({PANEL.whole('count(*)')} - 1) DIV {days_per_task}"
    chunked = with_columns(
        features,
        asked=requests,
        latest="if(is_run, latest, NULL)",
        stretch=chunk_id,
        last_stretch=last_chunk_id,
    )
    replicated = with_columns(chunked, task="explode(sequence(stretch, last_stretch))")
    task_window = SeriesWindow(("market_id", "task"), "obs_date")
    run_cols = [*PANEL.columns, "credit_series", *TARGETS]
    task_requests = "if(task = stretch, asked, NULL)"
    fits = fit_requested_models(
        replicated,
        task_window,
        task_requests,
        feature_cols,
        TARGETS,
        [*run_cols, "latest"],
    )

    prob_expr = probability(
        {name: f"latest.{name}" for name in feature_cols}, "intercept", "terms"
    )
    runs = aggregate(
        with_columns(fits, chance=prob_expr),
        [*run_cols, "n_samples"],
        **target_probability_aggs(),
    )
    return runs.filter("net IS NOT NULL").selectExpr(
        "market_id",
        "obs_date AS run_date",
        *target_probability_aggs(),
        "n_samples",
        "credit_series",
        *TARGETS,
    )
