-- The valid rows of the relation `records`, with their derived columns.
WITH timed AS (SELECT * EXCLUDE (faults, _corrupt_record) FROM ($judged_records) WHERE faults = [])
SELECT * FROM ($priced_records)
