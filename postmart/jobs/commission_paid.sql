-- Commission of every CSV feed line: parsed amount times the current rate of the reseller in its file name.
WITH lines AS (
    SELECT file_name, line_no,
           CASE WHEN strpos(file_name, '_') > 0
                 AND regexp_full_match(split_part(regexp_extract(file_name, '_([^_]*)$', 1), '.', 1), '[0-9]+')
                THEN TRY_CAST(split_part(regexp_extract(file_name, '_([^_]*)$', 1), '.', 1) AS BIGINT) END AS reseller_id,
           CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(total_amount AS DECIMAL(18,2)) END AS total_amount
    FROM csv_feed_lines
), rates AS (
    SELECT reseller_id, commission_pct FROM reseller_snapshots
    QUALIFY row_number() OVER (PARTITION BY reseller_id
                               ORDER BY loaded_timestamp DESC NULLS LAST, reseller_name DESC NULLS LAST,
                                        commission_pct DESC NULLS LAST) = 1
)
SELECT l.file_name, l.line_no, l.total_amount, r.commission_pct,
       CAST(round(l.total_amount * r.commission_pct, 2) AS DECIMAL(18,2)) AS commission_paid
FROM lines l LEFT JOIN rates r ON r.reseller_id = l.reseller_id
