-- uses: scoring_days
WITH labels AS (
    UNPIVOT (SELECT market_id, rally, decline FROM scoring_days WHERE is_training)
    ON rally, decline INTO NAME target VALUE label
)
SELECT market_id, target, count(label) AS n_samples,
    CASE WHEN n_samples = 0 THEN 'no_training_rows' ELSE 'one_class' END AS reason
FROM (SELECT DISTINCT market_id, unnest(['rally', 'decline']) AS target FROM tactical_features)
LEFT JOIN labels USING (market_id, target)
GROUP BY market_id, target
HAVING count(DISTINCT label) < 2
