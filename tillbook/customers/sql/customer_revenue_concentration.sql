WITH ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(cents) OVER best_first AS so_far,
        sum(cents) OVER () AS total
    FROM (
        SELECT customer_id, round(sum(net_amount) * 100)::BIGINT AS cents
        FROM ($finite_sales)
        GROUP BY customer_id
    )
    WINDOW best_first AS (ORDER BY cents DESC, customer_id)
)
SELECT customer_id, cents / 100 AS net_revenue, revenue_rank,
    so_far / nullif(total, 0) AS cumulative_share,
    CASE WHEN 100 * (so_far - cents) < 80 * total THEN 'A'
        WHEN 100 * (so_far - cents) < 95 * total THEN 'B' ELSE 'C' END AS tier
FROM ranked
