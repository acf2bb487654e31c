WITH sales AS (
    SELECT *, event_date - lag(event_date) OVER (PARTITION BY customer_id ORDER BY event_date) AS gap,
        count(*) OVER (PARTITION BY customer_id, product_category) AS category_rows
    FROM ($finite_sales)
)
SELECT customer_id, min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) AS transaction_count, count(*) FILTER (status = 'refunded') AS refunded_count,
    count(DISTINCT event_date) AS active_days, count(DISTINCT product_id) AS distinct_products,
    round(sum(net_amount), 2) AS net_revenue,
    first(product_category ORDER BY category_rows DESC, product_category)
        FILTER (product_category IS NOT NULL) AS top_category,
    nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM sales
GROUP BY customer_id
