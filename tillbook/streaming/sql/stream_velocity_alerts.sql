SELECT customer_id, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
    count(DISTINCT event_time) AS checkouts, min(event_time) AS first_time,
    max(event_time) AS last_time
FROM ($valid_transactions)
GROUP BY ALL
HAVING checkouts >= 5
