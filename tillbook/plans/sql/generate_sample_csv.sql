SELECT printf('tx-%06d', n) AS transaction_id,
    printf('cust-%05d', n % 5000 + 1) AS customer_id,
    strftime(TIMESTAMP '2026-05-01' + to_minutes(11 * (n - 1)), '%Y-%m-%dT%H:%M:%S') AS event_ts,
    ['NA', 'NA', 'EMEA', 'EMEA', 'EMEA', 'APAC', 'APAC', 'LATAM'][(n - 1) % 8 + 1] AS region,
    ['US', 'CA', 'DE', 'FR', 'GB', 'JP', 'SG', 'BR'][(n - 1) % 8 + 1] AS country,
    'sku-' || [1001, 1002, 2001, 2002, 3001, 3002][n % 6 + 1] AS product_id,
    ['hardware', 'software', 'services'][n % 6 // 2 + 1] AS product_category,
    (n % 5 + 1)::VARCHAR AS quantity,
    ([129.99, 79.50, 249.00, 399.00, 150.00, 95.00][n % 6 + 1] + n % 19 - 9)::VARCHAR AS unit_price,
    '0.0' || n % 6 AS discount_pct,
    ['card', 'invoice', 'wire', 'wallet'][n % 4 + 1] AS payment_method,
    if(n % 4 = 3, 'refunded', 'completed') AS status
FROM (SELECT row_number() OVER () AS n FROM raw_transactions)
