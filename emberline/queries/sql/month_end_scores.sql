-- Each market's latest scored row of every calendar month, with its listing.
-- uses: heat_scores
SELECT last_day(obs_date) AS month_end, market_id, market_name, region_name, heat_score, regime
FROM heat_scores LEFT JOIN markets USING (market_id)
WHERE heat_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market_id, month_end ORDER BY obs_date DESC) = 1
