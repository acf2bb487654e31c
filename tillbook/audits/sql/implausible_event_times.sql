SELECT transaction_id, country, event_time, received_at, net_amount, CASE
    WHEN event_time > received_at + INTERVAL 1 HOUR THEN 'after_delivery'
    WHEN event_time < date_trunc('second', received_at) - INTERVAL 365 DAY THEN 'too_old'
END AS problem
FROM ($valid_transactions)
WHERE problem IS NOT NULL
