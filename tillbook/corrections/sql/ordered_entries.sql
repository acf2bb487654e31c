-- Each id's latest record and usable corrections, with their place in its history.
WITH records AS (
    SELECT DISTINCT *, NULL::VARCHAR AS _corrupt_record FROM transaction_corrections
), entries AS (
    SELECT * EXCLUDE (received_at), NULL::BIGINT AS correction_id, received_at AS valid_from,
        'deliver' AS change_type
    FROM ($latest_transactions)
    UNION ALL BY NAME
    SELECT * RENAME (corrected_at AS valid_from) FROM ($cleaned_records)
    WHERE change_type = 'restate'
    UNION ALL BY NAME
    SELECT transaction_id, correction_id, corrected_at AS valid_from, change_type FROM records
    WHERE change_type = 'void' AND transaction_id IS NOT NULL
)
SELECT *, lead(valid_from) OVER history AS valid_to,
    (count(*) FILTER (change_type <> 'void') OVER history)::INTEGER AS version_no
FROM entries
WINDOW history AS (PARTITION BY transaction_id ORDER BY valid_from, correction_id NULLS FIRST)
