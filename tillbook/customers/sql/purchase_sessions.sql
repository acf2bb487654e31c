WITH paused AS (
    SELECT *, epoch(event_time - lag(event_time) OVER (
        PARTITION BY customer_id ORDER BY event_time
    )) AS pause
    FROM ($finite_sales)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (
        PARTITION BY customer_id ORDER BY event_time
    ) AS session_no
    FROM paused
)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS transaction_count, count(DISTINCT event_time) AS checkouts,
    sum(quantity)::BIGINT AS units_sold, round(sum(net_amount), 2) AS net_revenue
FROM numbered
GROUP BY customer_id, session_no
