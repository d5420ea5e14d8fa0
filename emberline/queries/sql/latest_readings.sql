-- uses: readings
SELECT market_id, series_id,
    row_number() OVER (PARTITION BY market_id, series_id ORDER BY observed_at DESC)::INT AS recency,
    observed_at, obs_value,
    first(observed_at) OVER w AS first_observed_at, first(obs_value) OVER w AS first_obs_value
FROM readings
WHERE obs_value IS NOT NULL
WINDOW w AS (PARTITION BY market_id, series_id ORDER BY observed_at)
QUALIFY recency <= 6
