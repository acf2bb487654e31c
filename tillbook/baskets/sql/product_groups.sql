WITH RECURSIVE edges AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM ($products_bought_together)
    WHERE 50 * together >= checkouts_a + checkouts_b - together
), reachable AS (
    SELECT product_id, product_id AS origin FROM ($checkout_lines)
    UNION
    SELECT neighbour, origin FROM reachable JOIN edges USING (product_id) WHERE origin < neighbour
), grouped AS (
    SELECT product_id, min(origin) AS group_id FROM reachable GROUP BY product_id
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM edges WHERE edges.product_id = grouped.product_id) AS links
FROM grouped
