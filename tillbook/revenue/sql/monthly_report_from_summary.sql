SELECT date_trunc('month', event_date)::DATE AS event_month, region, status,
    count(DISTINCT event_date) AS active_days,
    sum(transaction_count)::BIGINT AS transaction_count, sum(units_sold)::BIGINT AS units_sold,
    round(sum(if(finite, gross_revenue, 0)), 2) AS gross_revenue,
    round(sum(if(finite, net_revenue, 0)), 2) AS net_revenue,
    count(*) FILTER (NOT finite) AS non_finite_groups
FROM (SELECT *, isfinite(gross_revenue + net_revenue) AS finite FROM ($summarize_transactions))
WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY ALL
