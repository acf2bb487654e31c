WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM ($finite_sales)
    WHERE received_at <= event_time + INTERVAL 48 HOUR
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, region,
    count(*) AS transaction_count, sum(quantity)::BIGINT AS units_sold,
    round(sum(net_amount), 2) AS net_revenue
FROM placed
GROUP BY window_start, region
