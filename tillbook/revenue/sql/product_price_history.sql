WITH sales AS (
    SELECT product_id, country, unit_price, date_trunc('week', event_date)::DATE AS week
    FROM ($finite_sales)
    WHERE product_id IS NOT NULL AND country IS NOT NULL
), going AS (
    SELECT product_id, country, week, unit_price
    FROM sales
    GROUP BY product_id, country, week, unit_price
    QUALIFY count(*) >= 3
        AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY product_id, country, week)
), changes AS (
    SELECT *, lag(unit_price) OVER (PARTITION BY product_id, country ORDER BY week) AS before
    FROM going
    QUALIFY before IS DISTINCT FROM unit_price
), periods AS (
    SELECT product_id, country, week AS valid_from,
        lead(week) OVER (PARTITION BY product_id, country ORDER BY week) AS valid_to,
        unit_price, before AS previous_price
    FROM changes
)
SELECT p.*, count(*) AS transaction_count,
    count(*) FILTER (s.unit_price <> p.unit_price) AS off_price_count
FROM periods p
JOIN sales s USING (product_id, country)
WHERE week >= valid_from AND (valid_to IS NULL OR week < valid_to)
GROUP BY ALL
