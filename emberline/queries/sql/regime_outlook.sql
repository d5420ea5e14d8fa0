-- uses: regime_steps
WITH RECURSIVE chances AS (
    SELECT market_id, from_regime, to_regime, count(*) / sum(count(*)) OVER (PARTITION BY market_id, from_regime) AS chance
    FROM regime_steps GROUP BY market_id, from_regime, to_regime
), starts AS (
    SELECT market_id, arg_max(regime, obs_date) AS start_regime FROM heat_scores WHERE regime <> '' GROUP BY market_id
), walk AS (
    SELECT market_id, 0 AS months_ahead, start_regime AS regime, 1::DOUBLE AS probability FROM starts
    UNION ALL
    SELECT w.market_id, months_ahead + 1, coalesce(to_regime, regime), sum(probability * coalesce(chance, 1))
    FROM walk w LEFT JOIN chances c ON c.market_id = w.market_id AND from_regime = regime
    WHERE months_ahead < 12
    GROUP BY 1, 2, 3
), wanted AS (
    SELECT *, unnest(['Cold', 'Normal', 'Warm', 'Overheated', 'Extreme']) AS regime
    FROM (SELECT *, unnest([1, 3, 6, 12]) AS months_ahead FROM starts)
)
SELECT market_id, months_ahead, regime, start_regime, coalesce(probability, 0) AS probability
FROM wanted LEFT JOIN walk USING (market_id, months_ahead, regime)
