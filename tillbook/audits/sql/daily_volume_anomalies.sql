WITH daily AS (
    SELECT country, event_date, count(*) AS volume FROM ($valid_transactions) GROUP BY ALL
), judged AS (
    SELECT e.country, d.event_date, avg(e.volume) AS expected_count
    FROM (SELECT DISTINCT event_date FROM daily) d
    JOIN daily e ON d.event_date - e.event_date IN (7, 14, 21, 28)
    GROUP BY ALL
    HAVING count(*) = 4 AND expected_count >= 5
)
SELECT j.country, j.event_date, coalesce(volume, 0) AS transaction_count, expected_count,
    if(transaction_count > expected_count, 'spike', 'drop') AS direction
FROM judged j
LEFT JOIN daily d ON j.country IS NOT DISTINCT FROM d.country AND j.event_date = d.event_date
WHERE transaction_count >= 2 * expected_count OR transaction_count <= expected_count / 2
