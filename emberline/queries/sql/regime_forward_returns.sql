-- uses: heat_scores
SELECT regime, horizon, count(*) AS n_returns, avg(gain) AS mean_return, median(gain) AS median_return,
    min(gain) AS worst_return, avg((gain < 0)::DOUBLE) AS loss_share
FROM (
    SELECT *, lead(price, horizon) OVER (PARTITION BY market_id, horizon ORDER BY obs_date) / nullif(price, 0) - 1 AS gain
    FROM (SELECT *, unnest([3, 12]) AS horizon FROM heat_scores)
)
WHERE regime <> '' AND gain IS NOT NULL
GROUP BY regime, horizon
