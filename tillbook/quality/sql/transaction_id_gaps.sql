WITH serials AS (
    SELECT DISTINCT try_cast(transaction_id[2:] AS BIGINT) AS serial
    FROM raw_transactions
    WHERE regexp_full_match(transaction_id, 'T[0-9]{10}')
)
SELECT serial + 1 AS gap_start, lead(serial) OVER (ORDER BY serial) - 1 AS gap_end,
    gap_end - serial AS missing_count
FROM serials
QUALIFY missing_count > 0
