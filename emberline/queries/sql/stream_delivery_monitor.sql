SELECT series_id, received_at::DATE AS received_date,
    count(*) AS n_rows,
    count(DISTINCT obs_id) AS n_messages,
    count(DISTINCT obs_id) FILTER (observed_at IS NULL) AS n_undated,
    count(DISTINCT obs_id) FILTER (obs_value IS NULL OR NOT isfinite(obs_value)) AS n_missing,
    count(DISTINCT obs_id) FILTER (received_at > observed_at + INTERVAL 24 HOURS) AS n_late,
    floor(max(epoch_us(received_at) - epoch_us(observed_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM observations
GROUP BY ALL
