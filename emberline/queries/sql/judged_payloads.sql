-- Each distinct payload with its listed elements, and whether it is usable.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.observations[*]') END AS items
    FROM (SELECT DISTINCT * FROM api_payloads)
)
SELECT *,
    coalesce(http_status = 200 AND len(items) > 0 AND list_bool_and([
        coalesce(strftime(try_cast(item ->> 'date' AS DATE), '%Y-%m-%d') = (item ->> 'date'), false)
        FOR item IN items
    ]), false) AS is_usable
FROM parsed
