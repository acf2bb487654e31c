WITH sales AS ($valid_transactions)
SELECT * FROM ($summarized_sales)
