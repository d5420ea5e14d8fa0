-- uses: regime_steps
SELECT from_regime, to_regime, count(*) AS n_transitions, count(DISTINCT market_id) AS n_markets,
    count(*) / sum(count(*)) OVER (PARTITION BY from_regime) AS probability
FROM regime_steps
GROUP BY from_regime, to_regime
