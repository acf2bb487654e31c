WITH bands AS (
    SELECT event_month, product_category,
        CASE WHEN discount_pct = 1 THEN 'free' WHEN discount_pct > 0.25 THEN 'deep'
            WHEN discount_pct > 0.1 THEN 'medium' WHEN discount_pct > 0 THEN 'low'
            ELSE 'none' END AS band,
        $five_metrics
    FROM ($monthly_sales)
    GROUP BY event_month, product_category, band
)
SELECT * EXCLUDE (unique_customers), round(gross_revenue - net_revenue, 2) AS discount_given,
    transaction_count / sum(transaction_count) OVER (PARTITION BY event_month, product_category)
        AS transaction_share
FROM bands
