WITH shares AS (
    SELECT column_name, date_trunc('month', event_date)::DATE AS event_month, label,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name, event_month) AS share
    FROM ($valid_transactions) UNPIVOT INCLUDE NULLS (label FOR column_name IN (
        region, country, product_id, product_category, payment_method, status
    ))
    GROUP BY column_name, event_month, label
), earlier AS (
    SELECT * REPLACE ((event_month + INTERVAL 1 MONTH)::DATE AS event_month) FROM shares
), compared AS (
    SELECT coalesce(s.column_name, e.column_name) AS column_name,
        coalesce(s.event_month, e.event_month) AS event_month,
        coalesce(s.share, 0) AS share, coalesce(e.share, 0) AS earlier_share
    FROM shares s FULL JOIN earlier e ON s.column_name = e.column_name
        AND s.event_month = e.event_month AND s.label IS NOT DISTINCT FROM e.label
)
SELECT column_name, event_month, sum(abs(share - earlier_share)) / 2 AS distance,
    count(*) FILTER (earlier_share = 0) AS new_values,
    count(*) FILTER (share = 0) AS vanished_values
FROM compared
WHERE event_month IN (SELECT event_month FROM shares INTERSECT SELECT event_month FROM earlier)
GROUP BY ALL
