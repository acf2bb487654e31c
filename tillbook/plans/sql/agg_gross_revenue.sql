SELECT event_date, region, country, product_category, status, gross_revenue
FROM ($summarize_transactions)
