-- uses: month_end_scores
SELECT month_end, grouping(region_name) = 1 AS is_total, region_name, count(*) AS n_markets,
    avg(heat_score) AS mean_score, median(heat_score) AS median_score,
    avg((regime IN ('Overheated', 'Extreme'))::DOUBLE) AS hot_share, avg((regime = 'Cold')::DOUBLE) AS cold_share
FROM month_end_scores
GROUP BY month_end, ROLLUP (region_name)
