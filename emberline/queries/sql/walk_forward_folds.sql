-- uses: scoring_days
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY obs_date) - 1 AS place,
        count(*) OVER (PARTITION BY market_id) AS n
    FROM scoring_days WHERE is_training
), roles AS (
    SELECT *, place < n - (5 - fold) * (n // 6) AS trains, NOT trains AND place < n - (4 - fold) * (n // 6) AS tests
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM numbered WHERE n >= 6)
)
SELECT market_id, fold, count(*) FILTER (trains) AS n_train, count(*) FILTER (tests) AS n_test,
    max(obs_date) FILTER (trains) AS train_end,
    min(obs_date) FILTER (tests) AS test_start, max(obs_date) FILTER (tests) AS test_end,
    count(DISTINCT rally) FILTER (trains) + count(DISTINCT rally) FILTER (tests) = 4 AS rally_usable,
    count(DISTINCT decline) FILTER (trains) + count(DISTINCT decline) FILTER (tests) = 4 AS decline_usable
FROM roles
GROUP BY market_id, fold
