-- uses: readings
SELECT *,
    (forward_high / nullif(price, 0) - 1 >= 0.05)::DOUBLE AS rally,
    (forward_low / nullif(price, 0) - 1 <= -0.05)::DOUBLE AS decline
FROM (
    SELECT market_id, observed_at, obs_value AS price,
        CASE WHEN count(*) OVER w = 63 THEN max(obs_value) OVER w END AS forward_high,
        CASE WHEN count(*) OVER w = 63 THEN min(obs_value) OVER w END AS forward_low
    FROM readings
    WHERE series_id = 'SP500' AND obs_value IS NOT NULL
    WINDOW w AS (PARTITION BY market_id ORDER BY observed_at ROWS BETWEEN 1 FOLLOWING AND 63 FOLLOWING)
)
