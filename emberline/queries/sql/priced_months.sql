-- The filled spine with each market's flags and its chosen price.
-- uses: spine_join_fill, source_flags
SELECT *, CASE WHEN has_sp500_long THEN sp500_long ELSE sp500 END AS price
FROM spine_join_fill JOIN source_flags USING (market_id)
