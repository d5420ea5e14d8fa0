-- uses: daily_cells
SELECT *, (last_date - first_date) / 365.25::DOUBLE AS span_years, coalesce(span_years >= 7, false) AS is_long_enough
FROM (
    SELECT market_id, series_name, count(obs_value) AS n_values,
        min(obs_date) FILTER (obs_value IS NOT NULL) AS first_date,
        max(obs_date) FILTER (obs_value IS NOT NULL) AS last_date
    FROM daily_cells GROUP BY ALL
)
