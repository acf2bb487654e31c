WITH sales AS (
    SELECT * FROM ($valid_transactions)
    WHERE received_at < TIMESTAMP '2024-04-01'
        OR event_date BETWEEN DATE '2024-03-25' AND DATE '2024-04-30'
)
SELECT * FROM ($summarized_sales)
