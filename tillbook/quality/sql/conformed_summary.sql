WITH tidied AS (
    SELECT * REPLACE (
        translate(nullif(trim(region, ' '), ''), letters, upper(letters)) AS region,
        translate(nullif(trim(country, ' '), ''), letters, upper(letters)) AS country,
        translate(nullif(trim(product_id, ' '), ''), letters, upper(letters)) AS product_id,
        translate(nullif(trim(product_category, ' '), ''), upper(letters), letters)
            AS product_category,
        translate(nullif(trim(status, ' '), ''), upper(letters), letters) AS status
    )
    FROM (SELECT *, 'abcdefghijklmnopqrstuvwxyz' AS letters FROM ($valid_transactions))
), sales AS (
    SELECT t.* REPLACE (
        coalesce(m.region, t.region) AS region,
        coalesce(c.product_category, t.product_category) AS product_category
    )
    FROM tidied t
    LEFT JOIN markets m ON t.country = m.country
    LEFT JOIN product_catalog c ON t.product_id = c.product_id
)
SELECT * FROM ($summarized_sales)
