-- uses: tactical_features
WITH signals AS (
    UNPIVOT (
        SELECT market_id, obs_date, sp_3m_mom, -vix AS calm, -nfci AS ease, -credit AS tight, -credit_3m_chg AS tighter
        FROM tactical_features
    ) ON sp_3m_mom, calm, ease, tight, tighter INTO NAME signal VALUE x
), ranked AS (
    SELECT *, CASE WHEN count(*) OVER w >= 252 THEN
        (rank(ORDER BY x) OVER w + count(*) OVER w + 1 - rank(ORDER BY x DESC) OVER w) / 2 / count(*) OVER w * 100
        END AS percentile
    FROM signals
    WINDOW w AS (PARTITION BY market_id, signal ORDER BY obs_date ROWS UNBOUNDED PRECEDING)
), pillars AS (
    SELECT market_id, obs_date,
        avg(percentile) FILTER (signal = 'sp_3m_mom') AS momentum,
        avg(percentile) FILTER (signal = 'calm') AS sentiment,
        avg(percentile) FILTER (signal IN ('ease', 'tight', 'tighter')) AS credit_liq
    FROM tactical_features LEFT JOIN ranked USING (market_id, obs_date)
    GROUP BY market_id, obs_date
)
SELECT *, momentum * 0.4 + sentiment * 0.3 + credit_liq * 0.3 AS score,
    CASE WHEN score IS NULL THEN '' WHEN round(score, 9) < 30 THEN 'Cold' WHEN round(score, 9) < 60 THEN 'Normal'
        WHEN round(score, 9) < 75 THEN 'Warm' WHEN round(score, 9) < 85 THEN 'Overheated' ELSE 'Extreme' END AS regime
FROM pillars
