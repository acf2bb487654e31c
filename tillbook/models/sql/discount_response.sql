WITH centred AS (
    SELECT product_category, product_id,
        discount_pct - avg(discount_pct) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y,
        discount_pct <> min(discount_pct) OVER product AS other_discount,
        quantity <> min(quantity) OVER product AS other_quantity
    FROM ($valid_transactions)
    WHERE product_id IS NOT NULL
    WINDOW product AS (PARTITION BY product_category, product_id)
)
SELECT product_category, count(*) AS transaction_count, count(DISTINCT product_id) AS product_count,
    CASE WHEN bool_or(other_discount) THEN if(bool_or(other_quantity), sum(x * y) / sum(x * x), 0)
        END AS slope
FROM centred
GROUP BY product_category
HAVING count(*) >= 100
