-- uses: heat_scores
SELECT market_id, obs_date,
    round_even(round(COLUMNS(* EXCLUDE (market_id, obs_date, price, regime)) * 1e9) / 1e8, 0) / 10,
    regime
FROM heat_scores
