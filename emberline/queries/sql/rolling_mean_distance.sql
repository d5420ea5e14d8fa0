-- uses: readings
SELECT *, CASE WHEN abs(rolling_mean) >= 1e-9 THEN obs_value / rolling_mean - 1 END AS distance
FROM (
    SELECT *, CASE WHEN count(obs_value) OVER w = 12 THEN avg(obs_value) OVER w END AS rolling_mean
    FROM readings
    WINDOW w AS (PARTITION BY market_id, series_id ORDER BY observed_at ROWS 11 PRECEDING)
)
