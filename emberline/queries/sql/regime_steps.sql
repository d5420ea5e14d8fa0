-- Every pair of consecutive scored months of a market.
-- uses: heat_scores
SELECT market_id, regime AS from_regime, lead(regime) OVER (PARTITION BY market_id ORDER BY obs_date) AS to_regime
FROM heat_scores
QUALIFY from_regime <> '' AND to_regime <> ''
