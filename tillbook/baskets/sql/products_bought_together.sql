WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS checkouts FROM ($checkout_lines)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
    a.checkouts AS checkouts_a, b.checkouts AS checkouts_b,
    count(*) * (SELECT count(DISTINCT (customer_id, event_time)) FROM lines)
        / (a.checkouts * b.checkouts) AS lift
FROM lines a JOIN lines b USING (customer_id, event_time)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.checkouts, b.checkouts
HAVING count(*) >= 3
