WITH trimmed AS (
    SELECT DISTINCT file_id, sheet_idx, row_idx, col_idx,
        regexp_replace(cell_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text
    FROM sheet_cells
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d(-\d\d)?|\d\d?/\d\d?/\d{4}|[A-Za-z]{3} \d\d?, \d{4}')
            THEN try_strptime(text, ['%Y-%m-%d', '%Y-%m', '%m/%d/%Y', '%b %d, %Y'])::DATE END AS parsed_date,
        [
            CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(digits AS DOUBLE)) THEN try_cast(digits AS DOUBLE) END
            FOR digits IN [text, replace(text, ',', ''), regexp_extract(replace(text, ',', ''), '[\d.]+')]
        ] AS numbers
    FROM trimmed
)
SELECT file_id, sheet_idx, row_idx, col_idx, parsed_date, last_day(parsed_date) AS month_end,
    numbers[1] AS plain_number, numbers[2] AS grouped_number, numbers[3] AS extracted_number
FROM parsed
