-- uses: heat_scores
SELECT market_id, min(obs_date) AS start_date, max(obs_date) AS end_date, regime, count(*) AS n_rows,
    max(heat_score) AS peak_score, last(next_regime ORDER BY obs_date) AS next_regime
FROM (
    SELECT *, lead(regime) OVER w AS next_regime,
        row_number() OVER w - row_number() OVER (PARTITION BY market_id, regime ORDER BY obs_date) AS island
    FROM heat_scores
    WINDOW w AS (PARTITION BY market_id ORDER BY obs_date)
)
WHERE regime <> ''
GROUP BY market_id, regime, island
