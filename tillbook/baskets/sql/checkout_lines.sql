SELECT DISTINCT customer_id, event_time, product_id
FROM ($valid_transactions)
WHERE product_id IS NOT NULL
