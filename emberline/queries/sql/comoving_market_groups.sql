-- uses: heat_scores
WITH RECURSIVE scored AS (
    SELECT market_id, venue_id, obs_date, heat_score
    FROM heat_scores LEFT JOIN markets USING (market_id) WHERE heat_score IS NOT NULL
), links AS (
    SELECT a.market_id, b.market_id AS partner
    FROM scored a JOIN scored b USING (venue_id, obs_date)
    WHERE a.market_id <> b.market_id
    GROUP BY ALL
    HAVING count(*) >= 36 AND corr(a.heat_score, b.heat_score) BETWEEN 0.7 AND 2
), reached AS (
    SELECT DISTINCT market_id, market_id AS member FROM scored
    UNION
    SELECT r.market_id, partner FROM reached r JOIN links l ON l.market_id = r.member
)
SELECT market_id, min(member) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links l WHERE l.market_id = r.market_id) AS n_links
FROM reached r
GROUP BY market_id
