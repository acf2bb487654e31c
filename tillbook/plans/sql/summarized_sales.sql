-- The daily summary of the relation `sales`.
SELECT event_date, region, country, product_category, status, $five_metrics
FROM sales
GROUP BY event_date, region, country, product_category, status
