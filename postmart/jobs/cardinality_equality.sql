-- (product id, row count) pairs that differ between the snapshots and the staged products.
WITH staged AS (
    SELECT p.product_id, p.name, p.city, p.price, c.id AS geography_key, p.loaded_timestamp
    FROM product_snapshots p JOIN cities c ON p.city = c.cityname
    QUALIFY row_number() OVER (
        PARTITION BY p.product_id
        ORDER BY p.loaded_timestamp DESC NULLS LAST, p.name DESC NULLS LAST, p.city DESC NULLS LAST,
                 p.price DESC NULLS LAST, c.id DESC NULLS LAST) = 1
),
a AS (SELECT product_id AS value, count(*) AS num_rows FROM product_snapshots GROUP BY 1),
b AS (SELECT product_id AS value, count(*) AS num_rows FROM staged GROUP BY 1)
SELECT 'a' AS side, value, num_rows FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b' AS side, value, num_rows FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
