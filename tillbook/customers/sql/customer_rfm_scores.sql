WITH customers AS (
    SELECT customer_id, (DATE '2024-05-01' - max(event_date))::INTEGER AS recency_days,
        count(DISTINCT event_time) AS frequency, round(sum(net_amount), 2) AS monetary
    FROM ($finite_sales)
    WHERE event_date < DATE '2024-05-01'
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM customers
