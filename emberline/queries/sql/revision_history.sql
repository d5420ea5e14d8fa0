WITH publications AS (
    SELECT market_id, series_id, observed_at, received_at,
        CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value
    FROM observations WHERE observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market_id, series_id, observed_at, received_at ORDER BY obs_id DESC) = 1
), changes AS (
    SELECT * FROM publications
    WINDOW earlier AS (PARTITION BY market_id, series_id, observed_at ORDER BY received_at)
    QUALIFY row_number() OVER earlier = 1 OR obs_value IS DISTINCT FROM lag(obs_value) OVER earlier
)
SELECT market_id, series_id, observed_at, (row_number() OVER w)::INT AS version_no, obs_value,
    received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY market_id, series_id, observed_at ORDER BY received_at)
