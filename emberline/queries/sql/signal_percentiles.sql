-- uses: heat_signals
WITH pillars(pillar, weight, signals) AS (VALUES
    ('valuation', 0.25, ['valuation']),
    ('momentum', 0.20, ['mom_3m', 'mom_12m', 'dist_12m_avg']),
    ('sentiment', 0.20, ['vix_inv', 'naaim', 'aaii']),
    ('credit_liq', 0.20, ['credit_inv', 'credit_chg_3m_inv', 'nfci_inv', 'margin_yoy']),
    ('macro_gap', 0.15, ['macro_gap'])
), signals AS (
    UNPIVOT heat_signals ON COLUMNS(* EXCLUDE (market_id, obs_date)) INTO NAME signal_name VALUE signal_value
), ranked AS (
    SELECT market_id, a.obs_date, signal_name, a.signal_value, count(*) AS n_values,
        CASE WHEN count(*) >= 36 THEN (count(*) FILTER (b.signal_value < a.signal_value)
            + (count(*) FILTER (b.signal_value = a.signal_value) + 1) / 2) / count(*) * 100 END AS percentile
    FROM signals a JOIN signals b USING (market_id, signal_name)
    WHERE b.obs_date <= a.obs_date
    GROUP BY market_id, a.obs_date, signal_name, a.signal_value
)
SELECT market_id, obs_date, signal_name, pillar, signal_value, n_values, percentile,
    CASE WHEN count(DISTINCT pillar) FILTER (percentile IS NOT NULL) OVER (PARTITION BY market_id, obs_date) = 5
        THEN percentile * weight / count(percentile) OVER (PARTITION BY market_id, obs_date, pillar) END AS score_points
FROM ranked JOIN (SELECT pillar, weight, unnest(signals) AS signal_name FROM pillars) USING (signal_name)
