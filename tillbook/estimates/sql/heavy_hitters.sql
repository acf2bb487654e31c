WITH sales AS (SELECT *, count(*) OVER () AS total_rows FROM ($valid_transactions))
SELECT column_name, column_value, count(*) AS approx_count, total_rows
FROM sales UNPIVOT (column_value FOR column_name IN (customer_id, product_id))
GROUP BY column_name, column_value, total_rows
HAVING 200 * count(*) >= total_rows
