-- uses: unique_side_values, series_csv_scan
WITH changes AS (
    SELECT s.* FROM series_csv_scan s JOIN csv_files f USING (csv_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY s.market_id, s.source_name, obs_date ORDER BY landed_at DESC, csv_id DESC, line_no DESC
    ) = 1
)
SELECT market_id, source_name, obs_date,
    CASE WHEN csv_id IS NULL THEN t.obs_value ELSE c.obs_value END AS obs_value,
    CASE WHEN t.market_id IS NULL THEN 'inserted'
        WHEN csv_id IS NOT NULL AND c.obs_value IS DISTINCT FROM t.obs_value THEN 'updated'
        ELSE 'unchanged' END AS change_kind,
    csv_id
FROM unique_side_values t FULL JOIN changes c USING (market_id, source_name, obs_date)
