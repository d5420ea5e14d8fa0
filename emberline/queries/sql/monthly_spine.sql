-- The monthly master with unique dates and the side values of exactly those dates, unfilled.
-- uses: unique_side_values
WITH months AS (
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
    FROM monthly_panel WHERE obs_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market_id, obs_date ORDER BY row_id DESC) = 1
), sides AS (
    SELECT market_id, obs_date,
        max(obs_value) FILTER (source_name = 'cape') AS cape,
        max(obs_value) FILTER (source_name = 'sp500_long') AS sp500_long,
        max(obs_value) FILTER (source_name = 'margin_debt') AS margin_debt,
        max(obs_value) FILTER (source_name = 'naaim') AS naaim,
        max(obs_value) FILTER (source_name = 'aaii_spread') AS aaii_spread
    FROM unique_side_values GROUP BY market_id, obs_date
)
SELECT * FROM months LEFT JOIN sides USING (market_id, obs_date)
