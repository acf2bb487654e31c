WITH visits AS (SELECT DISTINCT region, event_date, customer_id FROM ($valid_transactions))
SELECT d.region, d.event_date,
    count(DISTINCT customer_id) FILTER (v.event_date = d.event_date) AS customers_1d,
    count(DISTINCT customer_id) FILTER (v.event_date > d.event_date - 7) AS customers_7d,
    count(DISTINCT customer_id) AS customers_30d
FROM (SELECT DISTINCT region, event_date FROM visits) d
JOIN visits v ON d.region IS NOT DISTINCT FROM v.region
    AND v.event_date BETWEEN d.event_date - 29 AND d.event_date
GROUP BY ALL
