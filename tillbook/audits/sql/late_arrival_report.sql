SELECT event_date, count(*) AS transaction_count, count(*) FILTER (delay > 48 * 3600) AS late_count,
    round(sum(net_amount), 2) AS net_revenue,
    round(sum(if(delay > 48 * 3600, net_amount, 0)), 2) AS late_net_revenue,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_seconds,
    max(delay) AS max_delay_seconds
FROM (
    SELECT *, floor((epoch_us(received_at) - epoch_us(event_time)) / 1e6)::BIGINT AS delay
    FROM ($finite_sales)
)
GROUP BY event_date
