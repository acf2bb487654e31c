SELECT transaction_id, count(*) AS copies,
    count(DISTINCT (
        customer_id, event_ts, region, country, product_id, product_category, quantity, unit_price,
        discount_pct, payment_method, status
    )) AS versions,
    versions > 1 AS conflicting,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ($valid_transactions)
GROUP BY transaction_id
HAVING copies > 1
