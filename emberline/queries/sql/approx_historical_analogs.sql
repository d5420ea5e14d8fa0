-- uses: heat_scores
WITH points AS (
    SELECT market_id, obs_date, [valuation, momentum, sentiment, credit_liq, macro_gap] AS profile
    FROM heat_scores WHERE heat_score IS NOT NULL
), pairs AS (
    SELECT q.market_id, q.obs_date AS as_of, p.market_id AS analog_market_id, p.obs_date AS analog_date,
        list_distance(q.profile, p.profile) AS distance
    FROM (SELECT * FROM points QUALIFY obs_date = max(obs_date) OVER (PARTITION BY market_id)) q
    JOIN points p ON p.obs_date <= q.obs_date - 365
)
SELECT market_id,
    row_number() OVER (PARTITION BY market_id ORDER BY distance, analog_market_id, analog_date)::INT AS place,
    as_of, analog_market_id, analog_date, distance
FROM pairs
QUALIFY place <= 10
