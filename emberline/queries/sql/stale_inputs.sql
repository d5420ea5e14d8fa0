-- uses: monthly_spine
WITH cells AS (
    SELECT *, max(obs_date) FILTER (own_value IS NOT NULL)
        OVER (PARTITION BY market_id, series_name ORDER BY obs_date) AS fresh_date
    FROM monthly_spine
    UNPIVOT INCLUDE NULLS (own_value FOR series_name IN (COLUMNS(* EXCLUDE (market_id, obs_date))))
), runs AS (
    SELECT market_id, series_name, fresh_date, max(obs_date) AS until, nullif(count(fresh_date), 0) - 1 AS n_filled
    FROM cells GROUP BY market_id, series_name, fresh_date
)
SELECT market_id, series_name, max(until) AS as_of, max(fresh_date) AS last_fresh_date,
    arg_max(n_filled, fresh_date) AS stale_rows,
    coalesce(sum(n_filled), 0)::BIGINT AS n_filled, coalesce(max(n_filled), 0) AS longest_fill
FROM runs
GROUP BY market_id, series_name
