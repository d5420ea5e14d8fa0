-- uses: readings
SELECT *, us_10y_yield - us_2y_yield AS curve_10y2y, curve_10y2y < 0 AS is_inverted
FROM (
    SELECT market_id, observed_at::DATE AS obs_date,
        arg_max(obs_value, observed_at) FILTER (series_id = 'DGS10') AS us_10y_yield,
        arg_max(obs_value, observed_at) FILTER (series_id = 'DGS2') AS us_2y_yield
    FROM readings GROUP BY ALL
)
WHERE curve_10y2y IS NOT NULL
