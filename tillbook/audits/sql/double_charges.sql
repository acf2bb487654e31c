WITH charges AS (
    SELECT DISTINCT transaction_id, customer_id, product_id, quantity, unit_price, discount_pct,
        event_time
    FROM ($finite_sales)
)
SELECT c.*,
    first(e.transaction_id ORDER BY e.event_time DESC, e.transaction_id) AS original_transaction_id,
    min(epoch(c.event_time - e.event_time))::INTEGER AS seconds_apart
FROM charges c JOIN charges e USING (customer_id, product_id, quantity, unit_price, discount_pct)
WHERE c.transaction_id <> e.transaction_id AND epoch(c.event_time - e.event_time) BETWEEN 1 AND 60
GROUP BY ALL
