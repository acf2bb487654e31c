WITH sales AS ($valid_transactions), labels AS (
    SELECT if(m.country IS NULL, 'unknown_country', 'wrong_region') AS problem, s.country AS code,
        s.region AS found_label, m.region AS expected_label, event_date
    FROM sales s LEFT JOIN markets m ON s.country = m.country
    UNION ALL
    SELECT if(c.product_id IS NULL, 'unknown_product', 'wrong_category'), s.product_id,
        s.product_category, c.product_category, event_date
    FROM sales s LEFT JOIN product_catalog c ON s.product_id = c.product_id
)
SELECT problem, code, found_label, expected_label, count(*) AS transaction_count,
    min(event_date) AS first_event_date, max(event_date) AS last_event_date
FROM labels
WHERE expected_label IS NULL OR found_label IS DISTINCT FROM expected_label
GROUP BY ALL
