-- uses: heat_score_history
WITH latest AS (
    SELECT * FROM heat_score_history WHERE heat_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY obs_date DESC) = 1
), zones(label, least) AS (VALUES ('Cold', 0), ('Normal', 30), ('Warm', 60), ('Overheated', 75), ('Extreme', 85))
SELECT market_id, pillar, obs_date, pillar_value,
    (SELECT arg_max(label, least) FROM zones WHERE least <= pillar_value) AS pillar_zone,
    heat_score, regime,
    (SELECT arg_max(label, least) FROM zones WHERE least <= heat_score) AS score_zone
FROM latest UNPIVOT (pillar_value FOR pillar IN (valuation, momentum, sentiment, credit_liq, macro_gap))
