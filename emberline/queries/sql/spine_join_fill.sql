-- uses: monthly_spine
SELECT market_id, obs_date,
    last_value(COLUMNS(* EXCLUDE (market_id, obs_date)) IGNORE NULLS) OVER (PARTITION BY market_id ORDER BY obs_date)
FROM monthly_spine
