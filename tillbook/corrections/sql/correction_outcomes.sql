WITH in_force AS (
    SELECT transaction_id, correction_id AS winner FROM ($ordered_entries) WHERE valid_to IS NULL
), records AS (
    SELECT DISTINCT *, NULL::VARCHAR AS _corrupt_record FROM transaction_corrections
)
SELECT correction_id, corrected_at, change_type, transaction_id, CASE
    WHEN change_type NOT IN ('restate', 'void') THEN 'unknown_type'
    WHEN transaction_id IS NULL THEN 'missing_required'
    WHEN change_type = 'restate' AND faults <> [] THEN faults[1]
    WHEN winner IS NULL THEN 'later_delivery'
    WHEN winner = correction_id THEN 'in_force'
    ELSE 'later_correction'
END AS outcome
FROM ($judged_records) LEFT JOIN in_force USING (transaction_id)
