SELECT event_date, region, country, product_category, status, transaction_count
FROM ($summarize_transactions)
