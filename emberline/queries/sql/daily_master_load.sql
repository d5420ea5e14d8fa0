-- uses: json_observations
WITH newest AS (
    SELECT * FROM json_observations JOIN series_catalog USING (series_id)
    QUALIFY rank() OVER (PARTITION BY market_id, series_name ORDER BY fetched_at DESC, payload_id DESC) = 1
), last_listed AS (
    SELECT * FROM newest WHERE obs_date >= DATE '1990-01-01'
    QUALIFY row_number() OVER (PARTITION BY payload_id, obs_date ORDER BY item_idx DESC) = 1
)
SELECT market_id, obs_date,
    max(obs_value) FILTER (series_name = 'sp500') AS sp500,
    max(obs_value) FILTER (series_name = 'vix') AS vix,
    max(obs_value) FILTER (series_name = 'consumer_sentiment') AS consumer_sentiment,
    max(obs_value) FILTER (series_name = 'us_10y_yield') AS us_10y_yield,
    max(obs_value) FILTER (series_name = 'us_2y_yield') AS us_2y_yield,
    max(obs_value) FILTER (series_name = 'us_10y_breakeven') AS us_10y_breakeven,
    max(obs_value) FILTER (series_name = 'nfci') AS nfci,
    max(obs_value) FILTER (series_name = 'hy_oas') AS hy_oas,
    max(obs_value) FILTER (series_name = 'baa_spread') AS baa_spread
FROM last_listed
GROUP BY market_id, obs_date
