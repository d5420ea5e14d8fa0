-- uses: forward_fill
SELECT market_id, series_id, observed_at, filled_value,
    lag(filled_value, 63) OVER w AS lag_63,
    filled_value - lag(filled_value, 3) OVER w AS diff_3,
    filled_value - lag(filled_value, 63) OVER w AS diff_63,
    filled_value / nullif(lag(filled_value, 3) OVER w, 0) - 1 AS growth_3,
    filled_value / nullif(lag(filled_value, 12) OVER w, 0) - 1 AS growth_12,
    filled_value / nullif(lag(filled_value, 63) OVER w, 0) - 1 AS growth_63
FROM forward_fill
WINDOW w AS (PARTITION BY market_id, series_id ORDER BY observed_at)
