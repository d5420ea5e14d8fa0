WITH files AS (
    SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines FROM csv_files
), lines AS (
    SELECT csv_id, generate_subscripts(lines, 1)::INT AS line_no, market_id, source_name, unnest(lines) AS line
    FROM files WHERE lines[1] = 'date,' || source_name
), split AS (
    SELECT *, [trim(regexp_replace(trim(field), '^"(.*)"$', '\1')) FOR field IN string_split(line, ',')] AS fields
    FROM lines WHERE line_no > 1 AND line <> ''
), judged AS (
    SELECT *, len(fields) = 2 AND strftime(try_cast(fields[1] AS DATE), '%Y-%m-%d') = fields[1]
        AND (fields[2] = '' OR regexp_full_match(fields[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(fields[2] AS DOUBLE))) AS is_ok
    FROM split
)
SELECT csv_id, line_no, market_id, source_name,
    CASE WHEN is_ok THEN try_cast(fields[1] AS DATE) END AS obs_date,
    CASE WHEN is_ok THEN try_cast(fields[2] AS DOUBLE) END AS obs_value,
    CASE WHEN is_ok THEN 'ok' ELSE 'malformed' END AS status
FROM judged
