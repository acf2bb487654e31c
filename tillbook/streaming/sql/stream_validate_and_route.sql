WITH records AS (SELECT * FROM raw_transactions)
SELECT if(received_at > event_time + INTERVAL 48 HOUR, 'late', 'accepted') AS destination,
    transaction_id, customer_id, event_ts, received_at, event_date, net_amount
FROM ($cleaned_records)
UNION ALL
SELECT 'rejected', transaction_id, customer_id, event_ts, received_at, NULL, NULL
FROM ($judged_records)
WHERE faults <> []
