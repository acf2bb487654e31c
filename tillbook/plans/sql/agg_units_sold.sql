SELECT event_date, region, country, product_category, status, units_sold
FROM ($summarize_transactions)
