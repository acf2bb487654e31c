WITH spending AS (
    SELECT customer_id, event_month, sum(round(net_amount * 100)) AS cents
    FROM ($monthly_sales)
    GROUP BY ALL
), compared AS (
    SELECT event_month, now.cents, earlier.cents AS previous, event_month = first_month AS is_first
    FROM spending AS now
    FULL JOIN (
        SELECT * REPLACE ((event_month + INTERVAL 1 MONTH)::DATE AS event_month) FROM spending
    ) AS earlier USING (customer_id, event_month)
    JOIN (
        SELECT customer_id, min(event_month) AS first_month FROM spending GROUP BY ALL
    ) USING (customer_id)
)
SELECT event_month,
    coalesce(sum(previous), 0) / 100 AS previous_revenue,
    coalesce(sum(cents) FILTER (is_first), 0) / 100 AS new_revenue,
    coalesce(sum(cents) FILTER (NOT is_first AND previous IS NULL), 0) / 100 AS returned_revenue,
    coalesce(sum(cents - previous) FILTER (cents > previous), 0) / 100 AS increased_revenue,
    coalesce(sum(previous - cents) FILTER (cents < previous), 0) / 100 AS decreased_revenue,
    coalesce(sum(previous) FILTER (cents IS NULL), 0) / 100 AS lapsed_revenue,
    sum(cents) / 100 AS net_revenue
FROM compared
GROUP BY event_month
HAVING count(cents) > 0
