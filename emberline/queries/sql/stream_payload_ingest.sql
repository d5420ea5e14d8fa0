-- uses: json_observations
SELECT market_id, series_name, obs_date, obs_value, payload_id
FROM json_observations JOIN series_catalog USING (series_id)
WHERE obs_date >= DATE '1990-01-01'
QUALIFY row_number() OVER (
    PARTITION BY market_id, series_name, obs_date ORDER BY fetched_at DESC, payload_id DESC, item_idx DESC
) = 1
