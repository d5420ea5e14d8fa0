-- The days that have all of their market's features, and whether they have labels too.
-- uses: tactical_features
SELECT *, rally + decline IS NOT NULL AS is_training
FROM tactical_features
WHERE vix + sp_3m_mom + dgs2_3m_chg + breakeven + nfci + curve_10y2y IS NOT NULL
    AND (credit_series IS NULL OR credit + credit_3m_chg IS NOT NULL)
