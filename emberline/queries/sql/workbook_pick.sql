WITH searched AS (
    SELECT * FROM workbook_files WHERE regexp_full_match(file_path, '(data/)?(manual/)?[^./][^/]*')
), candidates AS (
    SELECT *, 'margin_debt' AS source_name FROM searched
    WHERE file_path LIKE '%.xlsx' AND file_path ILIKE '%margin%' AND NOT contains(file_path, 'margin_debt')
    UNION ALL
    SELECT *, 'naaim' FROM searched WHERE file_path LIKE '%.xlsx' AND file_path ILIKE '%naaim%'
    UNION ALL
    SELECT *, 'aaii_spread' FROM searched
    WHERE (file_path LIKE '%.xlsx' OR file_path LIKE '%.xls') AND file_path ILIKE '%aaii%'
)
SELECT market_id, source_name, file_id, file_path,
    count(*) OVER (PARTITION BY market_id, source_name) AS n_candidates
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY market_id, source_name ORDER BY file_path DESC, modified_at DESC, file_id DESC
) = 1
