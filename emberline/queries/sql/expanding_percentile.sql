-- A value's ranks from below and from above among the rows so far give its mid-rank.
-- uses: readings
WITH ranked AS (
    SELECT *, count(obs_value) OVER w AS n_values,
        rank(ORDER BY obs_value NULLS LAST) OVER w AS from_below,
        rank(ORDER BY obs_value DESC NULLS LAST) OVER w AS from_above
    FROM readings
    WINDOW w AS (PARTITION BY market_id, series_id ORDER BY observed_at ROWS UNBOUNDED PRECEDING)
)
SELECT market_id, series_id, observed_at, obs_value, n_values,
    CASE WHEN obs_value IS NOT NULL AND n_values >= 36
        THEN (from_below + n_values + 1 - from_above) / 2 / n_values * 100 END AS percentile
FROM ranked
