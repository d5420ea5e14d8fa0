-- uses: heat_scores
SELECT market_id, obs_date, lag(regime) OVER w AS previous_regime, regime, heat_score,
    CASE WHEN heat_score > lag(heat_score) OVER w THEN 'hotter' ELSE 'cooler' END AS direction
FROM heat_scores
WHERE heat_score IS NOT NULL
WINDOW w AS (PARTITION BY market_id ORDER BY obs_date)
QUALIFY regime <> previous_regime
