WITH RECURSIVE lines AS ($checkout_lines), subsets AS (
    SELECT customer_id, event_time, [product_id] AS products FROM lines
    UNION ALL
    SELECT customer_id, event_time, list_append(products, product_id) AS grown
    FROM subsets JOIN lines USING (customer_id, event_time)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= 3
), counted AS (
    SELECT products, len(products)::INTEGER AS set_size, count(*) AS checkouts,
        (SELECT count(DISTINCT (customer_id, event_time)) FROM lines) AS all_checkouts
    FROM subsets
    GROUP BY products
)
SELECT products, set_size, checkouts, checkouts / all_checkouts AS support
FROM counted
WHERE set_size >= 2 AND checkouts * 10000 >= all_checkouts
