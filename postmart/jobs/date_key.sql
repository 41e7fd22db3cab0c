-- yyyyMMdd key of each CSV line's creation date; NULL unless it is a real date (and time).
WITH t AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CASE WHEN length(created_date) = 10 THEN try_strptime(created_date, '%Y-%m-%d')
                          ELSE try_strptime(created_date, '%Y-%m-%d %H:%M:%S') END END AS moment
    FROM csv_feed_lines
)
SELECT file_name, line_no, CAST(year(moment) * 10000 + month(moment) * 100 + day(moment) AS INTEGER) AS date_key FROM t
