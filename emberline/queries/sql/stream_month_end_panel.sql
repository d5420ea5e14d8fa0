-- uses: readings
SELECT market_id, series_id, last_day(observed_at) AS month_end, count(*) AS n_readings,
    arg_max(obs_value, observed_at) AS closing_value,
    max(observed_at) FILTER (obs_value IS NOT NULL) AS closing_at
FROM readings
GROUP BY ALL
