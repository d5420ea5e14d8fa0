-- uses: daily_master_load
WITH months AS (
    SELECT market_id, last_day(unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))) AS month_end
    FROM daily_master_load GROUP BY market_id
)
SELECT m.market_id, month_end AS obs_date,
    arg_max(sp500, obs_date) AS sp500,
    arg_max(vix, obs_date) AS vix,
    arg_max(consumer_sentiment, obs_date) AS consumer_sentiment,
    arg_max(us_10y_yield, obs_date) AS us_10y_yield,
    arg_max(us_2y_yield, obs_date) AS us_2y_yield,
    arg_max(us_10y_breakeven, obs_date) AS us_10y_breakeven,
    arg_max(nfci, obs_date) AS nfci,
    arg_max(hy_oas, obs_date) AS hy_oas,
    arg_max(baa_spread, obs_date) AS baa_spread
FROM (SELECT DISTINCT * FROM months) m
LEFT JOIN daily_master_load d ON d.market_id = m.market_id AND last_day(d.obs_date) = month_end
GROUP BY m.market_id, month_end
