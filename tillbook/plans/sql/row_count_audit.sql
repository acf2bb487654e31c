WITH records AS ($landed_records)
SELECT count(*) AS records_read, count(*) FILTER (faults = []) AS valid_records
FROM ($judged_records)
