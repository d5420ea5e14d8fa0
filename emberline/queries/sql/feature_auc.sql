-- The rank-sum form of the AUC.
-- uses: tactical_features
WITH cells AS (
    SELECT target, feature, CASE WHEN label IS NOT NULL THEN x END AS x, CASE WHEN x IS NOT NULL THEN label END AS label
    FROM (
        SELECT * FROM tactical_features UNPIVOT INCLUDE NULLS (
            x FOR feature IN (vix, sp_3m_mom, dgs2_3m_chg, breakeven, nfci, curve_10y2y, credit, credit_3m_chg))
    ) UNPIVOT INCLUDE NULLS (label FOR target IN (rally, decline))
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY target, feature ORDER BY x NULLS LAST)
        + (count(*) OVER (PARTITION BY target, feature, x) - 1) / 2 AS mid_rank
    FROM cells
)
SELECT target, feature, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
    (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY target, feature
