WITH published AS (
    WITH sales AS (SELECT * FROM ($valid_transactions) WHERE received_at < TIMESTAMP '2024-04-01')
    SELECT * FROM ($summarized_sales)
), actual AS ($summarize_transactions), stale AS (
    SELECT DISTINCT event_date, region, country, product_category, status
    FROM ((FROM published EXCEPT FROM actual) UNION ALL (FROM actual EXCEPT FROM published))
)
SELECT event_date, count(*) AS stale_groups,
    (SELECT coalesce(sum(transaction_count), 0)::BIGINT FROM published
        WHERE published.event_date = stale.event_date) AS published_count,
    (SELECT coalesce(sum(transaction_count), 0)::BIGINT FROM actual
        WHERE actual.event_date = stale.event_date) AS actual_count
FROM stale
GROUP BY event_date
