-- Natural customer id '<reseller>-<transaction>' of each CSV feed line.
WITH t AS (
    SELECT file_name, line_no, transaction_id, strpos(file_name, '_') > 0 AS has_sep,
           split_part(regexp_extract(file_name, '_([^_]*)$', 1), '.', 1) AS stem
    FROM csv_feed_lines
), r AS (
    SELECT file_name, line_no, transaction_id,
           CASE WHEN has_sep AND regexp_full_match(stem, '[0-9]+') THEN TRY_CAST(stem AS BIGINT) END AS reseller_id
    FROM t
)
SELECT file_name, line_no, reseller_id, CAST(reseller_id AS VARCHAR) || '-' || transaction_id AS natural_id FROM r
