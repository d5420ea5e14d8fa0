-- The daily master with one row per market and date, and finite values only.
SELECT market_id, obs_date,
    CASE WHEN isfinite(sp500) THEN sp500 END AS sp500,
    CASE WHEN isfinite(vix) THEN vix END AS vix,
    CASE WHEN isfinite(consumer_sentiment) THEN consumer_sentiment END AS consumer_sentiment,
    CASE WHEN isfinite(us_10y_yield) THEN us_10y_yield END AS us_10y_yield,
    CASE WHEN isfinite(us_2y_yield) THEN us_2y_yield END AS us_2y_yield,
    CASE WHEN isfinite(us_10y_breakeven) THEN us_10y_breakeven END AS us_10y_breakeven,
    CASE WHEN isfinite(nfci) THEN nfci END AS nfci,
    CASE WHEN isfinite(hy_oas) THEN hy_oas END AS hy_oas,
    CASE WHEN isfinite(baa_spread) THEN baa_spread END AS baa_spread
FROM daily_panel
WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market_id, obs_date ORDER BY row_id DESC) = 1
