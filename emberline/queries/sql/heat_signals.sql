-- uses: priced_months
SELECT market_id, obs_date,
    CASE WHEN has_cape THEN cape ELSE -us_10y_yield END AS valuation,
    price / nullif(lag(price, 3) OVER w, 0) - 1 AS mom_3m,
    price / nullif(lag(price, 12) OVER w, 0) - 1 AS mom_12m,
    CASE WHEN count(price) OVER (w ROWS 11 PRECEDING) = 12 THEN price / nullif(
        list_reduce(list(price) OVER (w ROWS 11 PRECEDING), lambda a, b: a + b) / 12, 0) - 1 END AS dist_12m_avg,
    -vix AS vix_inv,
    naaim,
    aaii_spread AS aaii,
    -baa_spread AS credit_inv,
    lag(baa_spread, 3) OVER w - baa_spread AS credit_chg_3m_inv,
    -nfci AS nfci_inv,
    margin_debt / nullif(lag(margin_debt, 12) OVER w, 0) - 1 AS margin_yoy,
    mom_12m - (consumer_sentiment / nullif(lag(consumer_sentiment, 12) OVER w, 0) - 1) AS macro_gap
FROM priced_months
WINDOW w AS (PARTITION BY market_id ORDER BY obs_date)
