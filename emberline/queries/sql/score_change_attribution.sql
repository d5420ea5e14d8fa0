-- uses: heat_scores
WITH changes AS (
    SELECT market_id, obs_date, lag(obs_date) OVER w AS previous_date,
        heat_score - lag(heat_score) OVER w AS score_change,
        0.25 * (valuation - lag(valuation) OVER w) AS valuation_points,
        0.20 * (momentum - lag(momentum) OVER w) AS momentum_points,
        0.20 * (sentiment - lag(sentiment) OVER w) AS sentiment_points,
        0.20 * (credit_liq - lag(credit_liq) OVER w) AS credit_liq_points,
        0.15 * (macro_gap - lag(macro_gap) OVER w) AS macro_gap_points
    FROM heat_scores
    WINDOW w AS (PARTITION BY market_id ORDER BY obs_date)
), sized AS (
    SELECT *, [
        abs(x) FOR x IN [valuation_points, momentum_points, sentiment_points, credit_liq_points, macro_gap_points]
    ] AS sizes
    FROM changes WHERE score_change IS NOT NULL
)
SELECT * EXCLUDE (sizes),
    ['valuation', 'momentum', 'sentiment', 'credit_liq', 'macro_gap'][
        list_position([x >= list_max(sizes) - 1e-9 FOR x IN sizes], true)
    ] AS main_driver
FROM sized
