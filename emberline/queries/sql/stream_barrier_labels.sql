-- uses: readings
WITH closes AS (
    SELECT market_id, observed_at::DATE AS obs_date, arg_max(obs_value, observed_at) AS close_price
    FROM readings WHERE series_id = 'SP500' AND obs_value IS NOT NULL GROUP BY ALL
)
SELECT *, max(obs_date) OVER w AS matured_on,
    (max(close_price) OVER w / nullif(close_price, 0) - 1 >= 0.05)::DOUBLE AS rally,
    (min(close_price) OVER w / nullif(close_price, 0) - 1 <= -0.05)::DOUBLE AS decline
FROM closes
WINDOW w AS (PARTITION BY market_id ORDER BY obs_date ROWS BETWEEN 1 FOLLOWING AND 63 FOLLOWING)
QUALIFY count(*) OVER w = 63 AND close_price <> 0
