-- uses: heat_scores
WITH priced AS (
    SELECT *, row_number() OVER w AS row_no, price >= max(price) OVER w AS is_peak
    FROM heat_scores WHERE price > 0
    WINDOW w AS (PARTITION BY market_id ORDER BY obs_date)
), peaks AS (
    SELECT *, lead(obs_date) OVER (PARTITION BY market_id ORDER BY obs_date) AS recovery_date
    FROM priced WHERE is_peak
), falls AS (
    SELECT market_id, p.row_no, p.obs_date AS peak_date, t.obs_date AS trough_date, recovery_date,
        t.price / p.price - 1 AS depth, p.heat_score AS peak_score
    FROM peaks p JOIN priced t USING (market_id)
    WHERE t.obs_date > p.obs_date AND (recovery_date IS NULL OR t.obs_date < recovery_date)
    QUALIFY row_number() OVER (PARTITION BY market_id, p.obs_date ORDER BY t.price, t.obs_date) = 1
)
SELECT market_id, peak_date, trough_date, recovery_date, depth, peak_score,
    count(heat_score)::INTEGER AS n_scored,
    min(obs_date) FILTER (regime IN ('Overheated', 'Extreme')) AS warning_date
FROM falls JOIN priced USING (market_id)
WHERE depth <= -0.05 AND priced.row_no BETWEEN falls.row_no - 11 AND falls.row_no
GROUP BY ALL
