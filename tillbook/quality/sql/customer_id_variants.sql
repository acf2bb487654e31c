WITH spellings AS (
    SELECT customer_id, count(*) AS transaction_count, translate(
        trim(customer_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS tidy_id
    FROM ($valid_transactions)
    GROUP BY customer_id
)
SELECT customer_id, transaction_count, first_value(customer_id) OVER alike AS usual_id,
    first_value(transaction_count) OVER alike AS usual_count
FROM spellings
WHERE tidy_id <> ''
WINDOW alike AS (PARTITION BY tidy_id ORDER BY transaction_count DESC, customer_id)
QUALIFY customer_id <> usual_id
