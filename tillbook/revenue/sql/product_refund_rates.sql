WITH products AS (
    SELECT event_month, product_id,
        count(*) FILTER (status = 'completed') AS completed_count,
        count(*) FILTER (status = 'refunded') AS refunded_count,
        round(sum(if(status = 'completed', net_amount, 0)), 2) AS completed_revenue,
        round(sum(if(status = 'refunded', net_amount, 0)), 2) AS refunded_revenue
    FROM ($monthly_sales)
    WHERE status IN ('completed', 'refunded')
    GROUP BY ALL
)
SELECT *, refunded_count / (completed_count + refunded_count) AS refund_rate,
    sum(refunded_count) OVER months / sum(completed_count + refunded_count) OVER months
        AS month_refund_rate
FROM products
WINDOW months AS (PARTITION BY event_month)
