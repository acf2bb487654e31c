WITH checkouts AS (
    SELECT event_month, region, count(*) AS lines, sum(round(net_amount * 100)) AS cents
    FROM ($monthly_sales)
    GROUP BY event_month, region, customer_id, event_time
)
SELECT event_month, region, count(*) AS checkouts, sum(lines) / count(*) AS mean_lines,
    count(*) FILTER (lines > 1) / count(*) AS multi_line_share, sum(cents) / 100 AS net_revenue,
    net_revenue / count(*) AS mean_value
FROM checkouts
GROUP BY event_month, region
