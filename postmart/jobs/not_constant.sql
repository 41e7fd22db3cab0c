-- Products whose versions carry exactly one distinct non-NULL price.
SELECT product_id, min(price) AS price FROM product_snapshots GROUP BY 1 HAVING count(DISTINCT price) = 1
