-- uses: judged_payloads
SELECT payload_id, (place - 1)::INT AS item_idx, market_id, series_id, fetched_at,
    try_cast(item ->> 'date' AS DATE) AS obs_date,
    CASE WHEN regexp_full_match(trim(item ->> 'value'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(trim(item ->> 'value') AS DOUBLE))
        THEN try_cast(trim(item ->> 'value') AS DOUBLE) END AS obs_value
FROM (
    SELECT payload_id, market_id, series_id, fetched_at,
        unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM judged_payloads WHERE is_usable
)
