SELECT event_date, region, country, product_category, status, net_revenue
FROM ($summarize_transactions)
