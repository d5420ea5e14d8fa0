-- uses: priced_days
WITH choices AS (
    SELECT market_id, CASE
        WHEN max(obs_date) - min(obs_date) FILTER (baa_spread IS NOT NULL) >= 7 * 365.25 THEN 'baa_spread'
        WHEN max(obs_date) - min(obs_date) FILTER (hy_oas IS NOT NULL) >= 7 * 365.25 THEN 'hy_oas' END AS credit_series
    FROM priced_days GROUP BY market_id
), days AS (
    SELECT *, CASE credit_series WHEN 'baa_spread' THEN baa_spread WHEN 'hy_oas' THEN hy_oas END AS credit
    FROM priced_days JOIN choices USING (market_id)
)
SELECT market_id, obs_date, vix,
    sp500 / nullif(lag(sp500, 63) OVER w, 0) - 1 AS sp_3m_mom,
    us_2y_yield - lag(us_2y_yield, 63) OVER w AS dgs2_3m_chg,
    us_10y_breakeven AS breakeven,
    nfci,
    us_10y_yield - us_2y_yield AS curve_10y2y,
    credit,
    credit - lag(credit, 63) OVER w AS credit_3m_chg,
    credit_series,
    CASE WHEN count(*) OVER ahead = 63 THEN (max(sp500) OVER ahead / nullif(sp500, 0) - 1 >= 0.05)::DOUBLE END AS rally,
    CASE WHEN count(*) OVER ahead = 63 THEN (min(sp500) OVER ahead / nullif(sp500, 0) - 1 <= -0.05)::DOUBLE END AS decline
FROM days
WINDOW w AS (PARTITION BY market_id ORDER BY obs_date), ahead AS (w ROWS BETWEEN 1 FOLLOWING AND 63 FOLLOWING)
