-- The side series with one row per market, source and date, and finite values only.
SELECT market_id, source_name, obs_date, CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value
FROM side_series
WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market_id, source_name, obs_date ORDER BY row_id DESC) = 1
