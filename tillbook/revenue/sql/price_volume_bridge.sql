WITH later AS (
    SELECT product_category, event_month, product_id, sum(quantity) AS units,
        sum(net_amount) AS revenue
    FROM ($monthly_sales)
    GROUP BY ALL
), earlier AS (
    SELECT * REPLACE ((event_month + INTERVAL 1 MONTH)::DATE AS event_month) FROM later
)
SELECT coalesce(l.product_category, e.product_category) AS product_category,
    coalesce(l.event_month, e.event_month) AS event_month,
    round(sum(e.revenue), 2) AS previous_revenue,
    round(sum(if(l.units IS NULL, e.revenue, 0)), 2) AS dropped_revenue,
    coalesce(sum(l.units * e.revenue / e.units), 0) AS constant_price_revenue,
    round(sum(if(e.units IS NULL, l.revenue, 0)), 2) AS new_revenue,
    round(sum(l.revenue), 2) AS net_revenue
FROM later l FULL JOIN earlier e ON l.event_month = e.event_month
    AND l.product_category IS NOT DISTINCT FROM e.product_category
    AND l.product_id IS NOT DISTINCT FROM e.product_id
GROUP BY 1, 2
HAVING count(l.units) > 0 AND count(e.units) > 0
