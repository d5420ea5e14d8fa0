-- uses: readings
WITH months AS (
    SELECT market_id, series_id, last_day(unnest(generate_series(
        date_trunc('month', min(observed_at)), max(observed_at), INTERVAL 1 MONTH))) AS month_end
    FROM readings GROUP BY market_id, series_id
), known_readings AS (
    SELECT m.*, observed_at, obs_value
    FROM months m JOIN observations USING (market_id, series_id)
    WHERE observed_at::DATE <= month_end AND received_at::DATE <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY market_id, series_id, month_end, observed_at ORDER BY received_at DESC, obs_id DESC
    ) = 1
), known AS (
    SELECT market_id, series_id, month_end,
        arg_max(obs_value, observed_at) AS known_value, max(observed_at) AS known_observed_at
    FROM known_readings WHERE isfinite(obs_value) GROUP BY ALL
), revised AS (
    SELECT market_id, series_id, month_end, arg_max(obs_value, observed_at) AS final_value
    FROM months JOIN readings USING (market_id, series_id)
    WHERE observed_at::DATE <= month_end GROUP BY ALL
)
SELECT market_id, series_id, month_end, known_value, known_observed_at, final_value,
    known_value IS DISTINCT FROM final_value AS is_hindsight
FROM revised LEFT JOIN known USING (market_id, series_id, month_end)
