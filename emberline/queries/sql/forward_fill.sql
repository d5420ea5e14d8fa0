-- uses: readings
SELECT r.*, known.obs_value AS filled_value, known.observed_at AS filled_from
FROM readings r
ASOF LEFT JOIN (SELECT * FROM readings WHERE obs_value IS NOT NULL) known
    ON r.market_id = known.market_id AND r.series_id = known.series_id AND r.observed_at >= known.observed_at
