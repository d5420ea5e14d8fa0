-- uses: expanding_percentile
SELECT * FROM expanding_percentile
WHERE obs_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market_id, series_id ORDER BY observed_at DESC) = 1
