-- uses: scoring_days
WITH cells AS (
    UNPIVOT scoring_days ON vix, sp_3m_mom, dgs2_3m_chg, breakeven, nfci, curve_10y2y, credit, credit_3m_chg
    INTO NAME feature VALUE x
), scaling AS (
    SELECT market_id, feature, avg(x) AS mean, CASE WHEN stddev_pop(x) < 1e-12 THEN 1 ELSE stddev_pop(x) END AS scale
    FROM cells WHERE is_training GROUP BY market_id, feature
)
SELECT market_id, obs_date, is_training,
    max((x - mean) / scale) FILTER (feature = 'vix') AS z_vix,
    max((x - mean) / scale) FILTER (feature = 'sp_3m_mom') AS z_sp_3m_mom,
    max((x - mean) / scale) FILTER (feature = 'dgs2_3m_chg') AS z_dgs2_3m_chg,
    max((x - mean) / scale) FILTER (feature = 'breakeven') AS z_breakeven,
    max((x - mean) / scale) FILTER (feature = 'nfci') AS z_nfci,
    max((x - mean) / scale) FILTER (feature = 'curve_10y2y') AS z_curve_10y2y,
    max((x - mean) / scale) FILTER (feature = 'credit') AS z_credit,
    max((x - mean) / scale) FILTER (feature = 'credit_3m_chg') AS z_credit_3m_chg
FROM cells JOIN scaling USING (market_id, feature)
GROUP BY market_id, obs_date, is_training
