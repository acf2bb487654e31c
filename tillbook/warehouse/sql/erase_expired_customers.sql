WITH stored AS (
    SELECT 'raw_transactions' AS source_table, received_at AS recorded_at,
        NULL::BIGINT AS correction_id, * EXCLUDE (received_at)
    FROM raw_transactions
    UNION ALL BY NAME
    SELECT 'transaction_corrections' AS source_table, corrected_at AS recorded_at,
        * EXCLUDE (corrected_at, change_type)
    FROM transaction_corrections
), judged AS (
    SELECT *, 'abcdefghijklmnopqrstuvwxyz' AS letters,
        translate(trim(customer_id, ' '), letters, upper(letters)) AS person,
        person <> '' AND max(recorded_at) OVER (PARTITION BY person) < '2024-02-01' AS expired
    FROM stored
)
SELECT * EXCLUDE (letters, person, expired) REPLACE (
    if(expired, 'ERASED', customer_id) AS customer_id,
    if(expired AND _corrupt_record IS NOT NULL, 'ERASED', _corrupt_record) AS _corrupt_record
)
FROM judged
