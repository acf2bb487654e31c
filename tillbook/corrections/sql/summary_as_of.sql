WITH raw_transactions AS (
    SELECT * FROM main.raw_transactions WHERE received_at < TIMESTAMP '2024-04-01'
), transaction_corrections AS (
    SELECT * FROM main.transaction_corrections WHERE corrected_at < TIMESTAMP '2024-04-01'
), sales AS ($merge_corrections)
SELECT * FROM ($summarized_sales)
