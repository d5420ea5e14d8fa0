-- uses: heat_scores, tactical_features
SELECT coalesce(s.regime, 'Unscored') AS regime, count(*) AS n_days, count(DISTINCT d.market_id) AS n_markets,
    avg(rally) AS rally_rate, avg(decline) AS decline_rate, avg(rally * decline) AS both_rate
FROM tactical_features d
ASOF LEFT JOIN (SELECT * FROM heat_scores WHERE regime <> '') s
    ON d.market_id = s.market_id AND date_trunc('month', d.obs_date)::DATE > s.obs_date
WHERE rally IS NOT NULL AND decline IS NOT NULL
GROUP BY 1
