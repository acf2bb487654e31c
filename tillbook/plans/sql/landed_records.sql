-- The records of the landed files, with the place and text of their lines.
WITH body AS (
    SELECT file_name, line_no, line_text, list_transform(
        regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', field[2:-2], field), '')
    ) AS fields
    FROM landing_lines
    WHERE trim(line_text, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
), numeric AS (
    SELECT *, list_transform(fields, lambda field: CASE
        WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN|-?Inf')
        THEN try_cast(trim(field) AS DOUBLE) END
    ) AS numbers
    FROM body
)
SELECT file_name, line_no, line_text,
    fields[1] AS transaction_id, fields[2] AS customer_id, fields[3] AS event_ts,
    fields[4] AS region, fields[5] AS country, fields[6] AS product_id,
    fields[7] AS product_category,
    if(regexp_full_match(fields[8], '[+-]?\d+'), try_cast(fields[8] AS INTEGER), NULL) AS quantity,
    numbers[9] AS unit_price, numbers[10] AS discount_pct,
    fields[11] AS payment_method, fields[12] AS status,
    CASE WHEN len(fields) <> 12
        OR (fields[8] IS NOT NULL AND quantity IS NULL)
        OR (fields[9] IS NOT NULL AND unit_price IS NULL)
        OR (fields[10] IS NOT NULL AND discount_pct IS NULL)
    THEN line_text END AS _corrupt_record
FROM numeric
