WITH records AS (SELECT * FROM raw_transactions)
SELECT * EXCLUDE (_corrupt_record, received_at, event_time, faults)
FROM ($judged_records)
WHERE NOT contains(faults, 'bad_discount')
