-- The daily master in long form, null cells included.
-- uses: unique_days
SELECT * FROM unique_days
UNPIVOT INCLUDE NULLS (obs_value FOR series_name IN (
    sp500, vix, consumer_sentiment, us_10y_yield, us_2y_yield, us_10y_breakeven, nfci, hy_oas, baa_spread
))
