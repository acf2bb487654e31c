SELECT c.product_id, c.product_category, base_price, count(quantity) AS transaction_count,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    coalesce(round(sum(net_amount), 2), 0) AS net_revenue,
    if(isfinite(base_price), units_sold * base_price, NULL) AS list_revenue,
    if(isfinite(base_price), count(*) FILTER (unit_price < base_price), NULL) AS below_list_count,
    net_revenue / nullif(list_revenue, 0) AS realization
FROM product_catalog c LEFT JOIN ($finite_sales) s ON c.product_id = s.product_id
GROUP BY c.product_id, c.product_category, base_price
