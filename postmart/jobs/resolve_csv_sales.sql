-- Latest landed CSV sales matched to staged products (by id, or by name when the id is empty),
-- channels (by name without one leading 'CH') and resellers, with commission.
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
), by_name AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (
        PARTITION BY name
        ORDER BY TRY_CAST(regexp_extract(product_id, '^PA([0-9]+)$', 1) AS DECIMAL(38,0)) ASC NULLS LAST,
                 product_id, geography_key, price) = 1
), channels AS (
    SELECT channel_name, min(channel_id) AS channel_id FROM (
        SELECT * FROM channel_snapshots
        QUALIFY row_number() OVER (PARTITION BY channel_id
                                   ORDER BY loaded_timestamp DESC NULLS LAST, channel_name DESC NULLS LAST) = 1)
    GROUP BY 1
), resellers AS (
    SELECT * FROM reseller_snapshots
    QUALIFY row_number() OVER (PARTITION BY reseller_id
                               ORDER BY loaded_timestamp DESC NULLS LAST, reseller_name DESC NULLS LAST,
                                        commission_pct DESC NULLS LAST) = 1
), matched AS (
    SELECT l.*, coalesce(pi.product_id, pn.product_id) AS product_key,
           coalesce(pi.geography_key, pn.geography_key) AS geo, coalesce(pi.price, pn.price) AS product_price
    FROM latest l
    LEFT JOIN staged pi ON coalesce(l.product_id, '') <> '' AND pi.product_id = l.product_id
    LEFT JOIN by_name pn ON coalesce(l.product_id, '') = '' AND pn.name = l.product_name
)
SELECT m.transaction_id, m.reseller_id AS sales_agent_key,
       md5(CAST(m.reseller_id AS VARCHAR) || '-' || CAST(m.reseller_id AS VARCHAR) || '-' || m.transaction_id)
           AS customer_key,
       m.product_key, c.channel_id AS channel_key,
       CAST(year(m.bought_date) * 10000 + month(m.bought_date) * 100 + day(m.bought_date) AS INTEGER) AS bought_date_key,
       m.geo AS geography_key, m.total_amount, m.qty, m.product_price AS price, r.commission_pct,
       CAST(round(m.total_amount * r.commission_pct, 2) AS DECIMAL(18,2)) AS commission_paid
FROM matched m
JOIN channels c ON c.channel_name = CASE WHEN m.sales_channel LIKE 'CH%' THEN substr(m.sales_channel, 3)
                                         ELSE m.sales_channel END
JOIN resellers r ON r.reseller_id = m.reseller_id
WHERE m.product_key IS NOT NULL
