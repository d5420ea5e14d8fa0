-- The current value of every market, series and instant of the feed.
SELECT market_id, series_id, observed_at, CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value
FROM observations
WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market_id, series_id, observed_at ORDER BY received_at DESC, obs_id DESC
) = 1
