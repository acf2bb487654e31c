WITH texts AS (
    SELECT column_name, text
    FROM raw_transactions UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        transaction_id, customer_id, event_ts, region, country, product_id, product_category,
        payment_method, status
    ))
), numbers AS (
    SELECT column_name, number
    FROM (SELECT quantity::DOUBLE AS quantity, unit_price, discount_pct FROM raw_transactions)
        UNPIVOT INCLUDE NULLS (number FOR column_name IN (quantity, unit_price, discount_pct))
)
SELECT column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(DISTINCT text) AS distinct_count, max(length(text))::INTEGER AS max_length,
    count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_count,
    NULL AS min_value, NULL AS max_value, NULL AS non_finite_count
FROM texts
GROUP BY column_name
UNION ALL
SELECT column_name, count(*), count(*) - count(number), count(DISTINCT number), NULL, NULL,
    min(number) FILTER (isfinite(number)), max(number) FILTER (isfinite(number)),
    count(*) FILTER (NOT isfinite(number))
FROM numbers
GROUP BY column_name
