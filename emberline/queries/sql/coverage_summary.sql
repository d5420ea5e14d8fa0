-- uses: heat_scores, source_flags
SELECT f.*,
    CASE WHEN has_sp500_long THEN 'sp500_long' ELSE 'sp500' END AS price_series,
    CASE WHEN has_cape THEN 'cape' ELSE 'us_10y_yield' END AS valuation_series,
    count(*) AS n_months, count(heat_score) AS n_scored,
    min(obs_date) FILTER (heat_score IS NOT NULL) AS first_scored,
    max(obs_date) FILTER (heat_score IS NOT NULL) AS last_scored
FROM source_flags f JOIN heat_scores USING (market_id)
GROUP BY ALL
