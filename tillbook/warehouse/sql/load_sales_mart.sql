WITH sales AS (
    SELECT *, date_trunc('month', received_at) AS delivery FROM ($valid_transactions)
), keys AS (
    SELECT name, value, row_number() OVER (PARTITION BY name ORDER BY min(delivery), value) AS key
    FROM sales UNPIVOT (value FOR name IN (customer_id, product_id, country))
    GROUP BY name, value
)
SELECT transaction_id, event_date, coalesce(c.key, 0) AS customer_key, customer_id,
    coalesce(p.key, 0) AS product_key, s.product_id, catalog.product_category,
    coalesce(m.key, 0) AS market_key, s.country, markets.region,
    status, quantity, gross_amount, net_amount
FROM sales s
LEFT JOIN keys c ON c.name = 'customer_id' AND c.value = s.customer_id
LEFT JOIN keys p ON p.name = 'product_id' AND p.value = s.product_id
LEFT JOIN keys m ON m.name = 'country' AND m.value = s.country
LEFT JOIN product_catalog catalog ON catalog.product_id = s.product_id
LEFT JOIN markets ON markets.country = s.country
