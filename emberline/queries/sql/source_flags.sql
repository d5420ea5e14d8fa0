-- Which side sources each market of the monthly master has.
SELECT market_id,
    count(*) FILTER (source_name = 'cape') > 0 AS has_cape,
    count(*) FILTER (source_name = 'sp500_long') > 0 AS has_sp500_long,
    count(*) FILTER (source_name = 'margin_debt') > 0 AS has_margin_debt,
    count(*) FILTER (source_name = 'naaim') > 0 AS has_naaim,
    count(*) FILTER (source_name = 'aaii_spread') > 0 AS has_aaii_spread
FROM (SELECT DISTINCT market_id FROM monthly_panel) LEFT JOIN side_series USING (market_id)
GROUP BY market_id
