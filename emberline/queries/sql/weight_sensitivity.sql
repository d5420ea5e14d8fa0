-- uses: heat_scores
WITH scenarios AS (
    SELECT market_id, obs_date, heat_score,
        (valuation + momentum + sentiment + credit_liq + macro_gap) / 5 AS equal,
        (heat_score - 0.25 * valuation) / 0.75 AS without_valuation,
        (heat_score - 0.20 * momentum) / 0.80 AS without_momentum,
        (heat_score - 0.20 * sentiment) / 0.80 AS without_sentiment,
        (heat_score - 0.20 * credit_liq) / 0.80 AS without_credit_liq,
        (heat_score - 0.15 * macro_gap) / 0.85 AS without_macro_gap
    FROM heat_scores WHERE heat_score IS NOT NULL
)
SELECT market_id, scenario, count(*) AS n_scored,
    avg(abs(score - heat_score)) AS mean_shift, max(abs(score - heat_score)) AS max_shift,
    count(*) FILTER (list_bool_or([
        (round(score, 9) < bound) <> (round(heat_score, 9) < bound) FOR bound IN [30, 60, 75, 85]
    ])) AS n_regime_changes,
    arg_max(score, obs_date) AS latest_score
FROM (UNPIVOT scenarios ON COLUMNS(* EXCLUDE (market_id, obs_date, heat_score)) INTO NAME scenario VALUE score)
GROUP BY market_id, scenario
