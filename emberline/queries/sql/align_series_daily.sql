-- uses: readings
SELECT market_id, observed_at::DATE AS obs_date,
    arg_max(obs_value, observed_at) FILTER (series_name = 'sp500') AS sp500,
    arg_max(obs_value, observed_at) FILTER (series_name = 'vix') AS vix,
    arg_max(obs_value, observed_at) FILTER (series_name = 'consumer_sentiment') AS consumer_sentiment,
    arg_max(obs_value, observed_at) FILTER (series_name = 'us_10y_yield') AS us_10y_yield,
    arg_max(obs_value, observed_at) FILTER (series_name = 'us_2y_yield') AS us_2y_yield,
    arg_max(obs_value, observed_at) FILTER (series_name = 'us_10y_breakeven') AS us_10y_breakeven,
    arg_max(obs_value, observed_at) FILTER (series_name = 'nfci') AS nfci,
    arg_max(obs_value, observed_at) FILTER (series_name = 'hy_oas') AS hy_oas,
    arg_max(obs_value, observed_at) FILTER (series_name = 'baa_spread') AS baa_spread
FROM readings JOIN series_catalog USING (series_id)
WHERE observed_at >= DATE '1990-01-01'
GROUP BY market_id, obs_date
