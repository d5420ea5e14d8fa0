-- uses: daily_cells, stream_payload_ingest
WITH cells AS (
    SELECT market_id, obs_date, series_name,
        CASE WHEN c.payload_id IS NULL THEN t.obs_value ELSE c.obs_value END AS merged,
        t.obs_value AS stored, t.market_id IS NOT NULL AS existed
    FROM daily_cells t FULL JOIN stream_payload_ingest c USING (market_id, obs_date, series_name)
)
SELECT market_id, obs_date,
    max(merged) FILTER (series_name = 'sp500') AS sp500,
    max(merged) FILTER (series_name = 'vix') AS vix,
    max(merged) FILTER (series_name = 'consumer_sentiment') AS consumer_sentiment,
    max(merged) FILTER (series_name = 'us_10y_yield') AS us_10y_yield,
    max(merged) FILTER (series_name = 'us_2y_yield') AS us_2y_yield,
    max(merged) FILTER (series_name = 'us_10y_breakeven') AS us_10y_breakeven,
    max(merged) FILTER (series_name = 'nfci') AS nfci,
    max(merged) FILTER (series_name = 'hy_oas') AS hy_oas,
    max(merged) FILTER (series_name = 'baa_spread') AS baa_spread,
    CASE WHEN NOT bool_or(existed) THEN 'inserted'
        WHEN bool_or(merged IS DISTINCT FROM stored) THEN 'updated'
        ELSE 'unchanged' END AS change_kind
FROM cells
GROUP BY market_id, obs_date
