-- uses: priced_days, tactical_features
SELECT market_id, series_name, count(spread) AS n_values,
    min(obs_date) FILTER (spread IS NOT NULL) AS first_date,
    max(obs_date) FILTER (spread IS NOT NULL) AS last_date,
    (last_date - first_date) / 365.25::DOUBLE AS span_years,
    series_name IS NOT DISTINCT FROM any_value(credit_series) AS is_chosen
FROM (SELECT * FROM priced_days UNPIVOT INCLUDE NULLS (spread FOR series_name IN (baa_spread, hy_oas)))
JOIN tactical_features USING (market_id, obs_date)
GROUP BY market_id, series_name
