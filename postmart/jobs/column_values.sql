-- Five most frequent sales-channel spellings of 2024 CSV lines, with their position.
WITH c AS (SELECT sales_channel AS value, count(*) AS n FROM csv_feed_lines WHERE created_date LIKE '2024%' GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS position, value, n FROM c)
SELECT position, value, n FROM r WHERE position <= 5
UNION ALL SELECT 1, NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM c)
