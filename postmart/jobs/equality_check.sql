-- Resolved CSV sales against the latest landed CSV sales, as sets both ways (transaction, agent, qty, amount).
WITH lines AS (
    SELECT file_name, line_no, transaction_id, product_name, product_id, sales_channel, customer_first_name,
           customer_last_name, customer_email, series_city,
           CASE WHEN strpos(file_name, '_') > 0
                 AND regexp_full_match(split_part(regexp_extract(file_name, '_([^_]*)$', 1), '.', 1), '[0-9]+')
                THEN TRY_CAST(split_part(regexp_extract(file_name, '_([^_]*)$', 1), '.', 1) AS BIGINT) END AS reseller_id,
           CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS qty,
           CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(total_amount AS DECIMAL(18,2)) END AS total_amount,
           CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(CASE WHEN length(created_date) = 10 THEN try_strptime(created_date, '%Y-%m-%d')
                               ELSE try_strptime(created_date, '%Y-%m-%d %H:%M:%S') END AS DATE) END AS bought_date
    FROM csv_feed_lines
), accepted AS (
    SELECT file_name FROM lines GROUP BY 1
    HAVING count_if(qty IS NULL OR total_amount IS NULL OR bought_date IS NULL) = 0
), landed AS (
    SELECT l.file_name AS imported_file, l.line_no AS record_no, l.reseller_id, l.transaction_id, l.product_name,
           l.product_id, l.qty, l.total_amount, l.sales_channel, l.customer_first_name, l.customer_last_name,
           l.customer_email, l.series_city AS office_location, l.bought_date, f.modified_at AS loaded_timestamp
    FROM lines l
    JOIN accepted a ON a.file_name = l.file_name
    JOIN feed_listing f ON f.file_name = l.file_name AND f.extension = 'csv'
), latest AS (
    SELECT * FROM landed
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, reseller_id
        ORDER BY loaded_timestamp DESC NULLS LAST, record_no DESC NULLS LAST, imported_file DESC NULLS LAST,
                 product_name DESC NULLS LAST, product_id DESC NULLS LAST, qty DESC NULLS LAST,
                 total_amount DESC NULLS LAST, sales_channel DESC NULLS LAST, customer_first_name DESC NULLS LAST,
                 customer_last_name DESC NULLS LAST, customer_email DESC NULLS LAST,
                 office_location DESC NULLS LAST, bought_date DESC NULLS LAST) = 1
),
staged AS (
    SELECT p.product_id, p.name, p.price, c.id AS geography_key
    FROM product_snapshots p JOIN cities c ON p.city = c.cityname
    QUALIFY row_number() OVER (
        PARTITION BY p.product_id
        ORDER BY p.loaded_timestamp DESC NULLS LAST, p.name DESC NULLS LAST, p.city DESC NULLS LAST,
                 p.price DESC NULLS LAST, c.id DESC NULLS LAST) = 1
), names AS (SELECT DISTINCT name FROM staged),
channels AS (
    SELECT DISTINCT channel_name FROM (
        SELECT * FROM channel_snapshots
        QUALIFY row_number() OVER (PARTITION BY channel_id
                                   ORDER BY loaded_timestamp DESC NULLS LAST, channel_name DESC NULLS LAST) = 1)
), resellers AS (SELECT DISTINCT reseller_id FROM reseller_snapshots),
a AS (
    SELECT l.transaction_id, l.reseller_id AS sales_agent_key, l.qty, l.total_amount FROM latest l
    WHERE (CASE WHEN coalesce(l.product_id, '') <> '' THEN l.product_id IN (SELECT product_id FROM staged)
                ELSE l.product_name IN (SELECT name FROM names) END)
      AND (CASE WHEN l.sales_channel LIKE 'CH%' THEN substr(l.sales_channel, 3) ELSE l.sales_channel END)
          IN (SELECT channel_name FROM channels)
      AND l.reseller_id IN (SELECT reseller_id FROM resellers)
), b AS (SELECT transaction_id, reseller_id AS sales_agent_key, qty, total_amount FROM latest)
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a' AS which_diff, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
