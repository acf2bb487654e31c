SELECT (4 - bit_count(grouping(event_month, region, country, product_category)))::INTEGER
        AS rollup_level,
    event_month, region, country, product_category, $five_metrics
FROM ($monthly_sales)
GROUP BY ROLLUP (event_month, region, country, product_category)
HAVING count(*) > 0
