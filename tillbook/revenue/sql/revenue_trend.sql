WITH daily AS (
    SELECT country, event_date, event_month, round(sum(net_amount), 2) AS revenue
    FROM ($monthly_sales)
    GROUP BY ALL
)
SELECT d.country, d.event_date, d.revenue AS net_revenue,
    round(sum(e.revenue) FILTER (d.event_date - e.event_date < 7), 2) / 7 AS average_7d,
    round(sum(e.revenue) FILTER (d.event_month = e.event_month), 2) AS month_to_date,
    sum(if(d.event_date - e.event_date = 7, e.revenue, 0)) AS week_before,
    d.revenue / nullif(week_before, 0) AS week_ratio
FROM daily d
JOIN daily e ON d.country IS NOT DISTINCT FROM e.country AND e.event_date <= d.event_date
GROUP BY d.country, d.event_date, d.revenue
