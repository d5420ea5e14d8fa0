-- The filled daily master from each market's first price on.
-- uses: unique_days
SELECT * FROM (
    SELECT market_id, obs_date,
        last_value(COLUMNS(* EXCLUDE (market_id, obs_date)) IGNORE NULLS) OVER (PARTITION BY market_id ORDER BY obs_date)
    FROM unique_days
)
WHERE sp500 IS NOT NULL
