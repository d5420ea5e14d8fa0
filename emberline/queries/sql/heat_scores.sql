-- The score history before rounding, with each month's price.
-- uses: signal_percentiles, priced_months
WITH pillars AS (
    SELECT market_id, obs_date, price,
        avg(percentile ORDER BY signal_name) FILTER (pillar = 'valuation') AS valuation,
        avg(percentile ORDER BY signal_name) FILTER (pillar = 'momentum') AS momentum,
        avg(percentile ORDER BY signal_name) FILTER (pillar = 'sentiment') AS sentiment,
        avg(percentile ORDER BY signal_name) FILTER (pillar = 'credit_liq') AS credit_liq,
        avg(percentile ORDER BY signal_name) FILTER (pillar = 'macro_gap') AS macro_gap
    FROM priced_months LEFT JOIN signal_percentiles USING (market_id, obs_date)
    GROUP BY market_id, obs_date, price
)
SELECT *, valuation * 0.25 + momentum * 0.20 + sentiment * 0.20 + credit_liq * 0.20 + macro_gap * 0.15 AS heat_score,
    CASE WHEN heat_score IS NULL THEN '' WHEN round(heat_score, 9) < 30 THEN 'Cold'
        WHEN round(heat_score, 9) < 60 THEN 'Normal' WHEN round(heat_score, 9) < 75 THEN 'Warm'
        WHEN round(heat_score, 9) < 85 THEN 'Overheated' ELSE 'Extreme' END AS regime
FROM pillars
