-- uses: month_end_scores
SELECT month_end,
    row_number() OVER (PARTITION BY month_end ORDER BY round(heat_score, 9) DESC, market_id)::INT AS place,
    market_id, market_name, heat_score, regime, count(*) OVER (PARTITION BY month_end) AS n_markets
FROM month_end_scores
QUALIFY place <= 10
