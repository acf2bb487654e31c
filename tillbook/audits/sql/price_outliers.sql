WITH sales AS ($finite_sales), medians AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM sales
    GROUP BY product_id
    HAVING count(*) >= 10
)
SELECT transaction_id, product_id, event_time, unit_price, median_price,
    if(unit_price > median_price, 'high', 'low') AS direction
FROM sales JOIN medians USING (product_id)
WHERE unit_price > 4 * median_price OR 4 * unit_price < median_price
