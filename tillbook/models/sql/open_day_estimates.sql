WITH known AS (
    SELECT *, DATE '2024-04-01' - event_date AS age, received_at::DATE - event_date AS delay
    FROM ($finite_sales)
    WHERE received_at < TIMESTAMP '2024-04-01'
), days AS (
    SELECT age, count(*) AS records, round(sum(net_amount), 2) AS revenue FROM known GROUP BY ALL
), usual AS (
    SELECT age % 7 AS weekday, median(records) AS usual_count, median(revenue) AS usual_revenue
    FROM days
    WHERE age BETWEEN 43 AND 98
    GROUP BY ALL
), judged AS (
    SELECT *, (
        SELECT median(share) FROM (
            SELECT avg((delay < open_days.age)::INTEGER) AS share
            FROM known
            WHERE known.age BETWEEN 43 AND 98
            GROUP BY known.event_date
        )
    ) AS completeness
    FROM range(1, 43) open_days(age)
)
SELECT DATE '2024-04-01' - age::INTEGER AS event_date, coalesce(records, 0) AS known_count,
    coalesce(revenue, 0) AS known_revenue, completeness,
    coalesce(known_count <= 0.1 * completeness * usual_count, false) AS stalled,
    if(stalled, usual_count, known_count / nullif(completeness, 0)) AS expected_count,
    if(stalled, usual_revenue, known_revenue / nullif(completeness, 0)) AS expected_revenue
FROM judged
LEFT JOIN days USING (age)
LEFT JOIN usual ON age % 7 = weekday
