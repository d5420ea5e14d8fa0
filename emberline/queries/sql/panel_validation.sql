WITH raw AS (
    SELECT 'daily' AS panel_name, * FROM daily_panel UNION ALL SELECT 'monthly', * FROM monthly_panel
), compared AS (
    SELECT panel_name, market_id, obs_date,
        [sp500, vix, consumer_sentiment, us_10y_yield, us_2y_yield, us_10y_breakeven, nfci, hy_oas, baa_spread] AS cells,
        max(obs_date) OVER (PARTITION BY panel_name, market_id ORDER BY row_id) AS furthest,
        obs_date - lag(obs_date) OVER (PARTITION BY panel_name, market_id ORDER BY obs_date) AS gap
    FROM raw
), counted AS (
    SELECT panel_name, market_id,
        count(*) AS n_rows,
        count(*) - count(obs_date) AS n_undated,
        count(obs_date) - count(DISTINCT obs_date) AS n_repeated,
        count(DISTINCT obs_date) FILTER (differs) AS n_conflicting,
        sum(len([x FOR x IN cells IF NOT isfinite(x)]))::BIGINT AS n_non_finite,
        count(*) FILTER (obs_date < furthest) AS n_out_of_order,
        count(*) FILTER (panel_name = 'monthly' AND obs_date <> last_day(obs_date)) AS n_off_month_end,
        nullif(max(gap), 0)::INT AS max_gap_days
    FROM (
        SELECT *, cells IS DISTINCT FROM first(cells) OVER (PARTITION BY panel_name, market_id, obs_date) AS differs
        FROM compared
    )
    GROUP BY panel_name, market_id
)
SELECT *, n_undated + n_repeated + n_conflicting + n_non_finite + n_out_of_order + n_off_month_end = 0 AS is_valid
FROM counted
