-- uses: readings
SELECT market_id, series_id, last_day(observed_at) AS month_end, count(*) AS n_values, avg(obs_value) AS mean_value
FROM readings
WHERE obs_value IS NOT NULL
GROUP BY ALL
