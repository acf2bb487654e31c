SELECT event_month, region,
    (row_number() OVER (
        PARTITION BY event_month, region ORDER BY net_revenue DESC, product_id
    ))::INTEGER AS revenue_rank,
    product_id, net_revenue, units_sold, unique_customers
FROM (
    SELECT event_month, region, product_id, $five_metrics
    FROM ($monthly_sales)
    WHERE product_id IS NOT NULL
    GROUP BY event_month, region, product_id
)
QUALIFY revenue_rank <= 10
