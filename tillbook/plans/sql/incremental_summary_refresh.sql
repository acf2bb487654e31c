WITH deliveries AS (
    SELECT event_date, date_trunc('month', max(received_at))::DATE AS last_delivery
    FROM ($valid_transactions)
    GROUP BY event_date
)
SELECT * FROM ($summarize_transactions) JOIN deliveries USING (event_date)
