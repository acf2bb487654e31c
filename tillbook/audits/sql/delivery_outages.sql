WITH counts AS (
    SELECT floor(epoch(received_at) / 3600)::BIGINT AS hour, count(*) AS arrived
    FROM raw_transactions
    WHERE received_at < TIMESTAMP '2024-05-01'
    GROUP BY ALL
), calendar AS (
    SELECT last, count(DISTINCT (last - 1 - counts.hour) // 168) AS weeks,
        unnest(range(min(counts.hour), last)) AS hour
    FROM (SELECT *, (epoch(TIMESTAMP '2024-05-01') / 3600)::BIGINT AS last FROM counts) counts
    GROUP BY last
), hours AS (
    SELECT hour, last, weeks, coalesce(arrived, 0) AS n,
        sum(n) OVER (PARTITION BY hour % 168) AS usual
    FROM calendar LEFT JOIN counts USING (hour)
), balances AS (
    SELECT *, sum(usual * 10 - n * 100 * weeks) OVER (ORDER BY hour) AS balance,
        sum(n) OVER (ORDER BY hour) - n AS earlier, lead(n) OVER (ORDER BY hour) AS next_n
    FROM hours
), shortfalls AS (
    SELECT *, balance - min(balance) OVER (ORDER BY hour) AS shortfall FROM balances
), numbered AS (
    SELECT *, count(*) FILTER (shortfall = 0) OVER (ORDER BY hour) AS episode FROM shortfalls
), episodes AS (
    SELECT last, weeks, min(hour) AS first, arg_max(hour, (shortfall, hour)) AS worst,
        max(hour) = last - 1 AND max(shortfall) - arg_max(shortfall, hour) < 300 * weeks AS lasts
    FROM numbered
    WHERE shortfall > 0
    GROUP BY episode, last, weeks
    HAVING max(shortfall) >= 300 * weeks AND min(earlier) >= 30
)
SELECT make_timestamp(first * 3600000000) AS silent_from,
    if(lasts, NULL, make_timestamp((worst + 1) * 3600000000)) AS resumed_at,
    if(lasts, e.last, worst + 1) - first AS silent_hours,
    sum(usual)::BIGINT / min(e.weeks) AS expected_records, sum(n)::BIGINT AS records,
    max(next_n) FILTER (hour = worst AND NOT lasts) AS backlog
FROM episodes e
JOIN balances ON hour BETWEEN first AND worst
WHERE silent_hours >= 6
GROUP BY ALL
