-- The valid delivered records, with their derived columns and received_at.
WITH records AS (SELECT * FROM raw_transactions)
SELECT * FROM ($cleaned_records)
