SELECT event_date, region, country, product_category, status, unique_customers
FROM ($summarize_transactions)
