-- Publishing changes no value.
SELECT * FROM ($summarize_transactions)
