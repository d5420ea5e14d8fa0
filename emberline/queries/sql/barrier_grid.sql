-- uses: priced_days
WITH moves AS (
    SELECT market_id, horizon,
        max(sp500) OVER w / nullif(sp500, 0) - 1 AS up, min(sp500) OVER w / nullif(sp500, 0) - 1 AS down
    FROM (SELECT *, unnest([21, 63, 126, 252]) AS horizon FROM priced_days)
    WINDOW w AS (PARTITION BY market_id, horizon ORDER BY obs_date ROWS BETWEEN 1 FOLLOWING AND horizon FOLLOWING)
    QUALIFY count(*) OVER w = horizon AND sp500 <> 0
)
SELECT market_id, horizon, threshold_pct, count(*) AS n_rows,
    avg((up >= threshold_pct / 100)::DOUBLE) AS rally_rate, avg((down <= -threshold_pct / 100)::DOUBLE) AS decline_rate
FROM (SELECT *, unnest([3, 5, 10]) AS threshold_pct FROM moves)
GROUP BY market_id, horizon, threshold_pct
