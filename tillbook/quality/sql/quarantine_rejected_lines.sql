WITH records AS ($landed_records)
SELECT file_name, line_no, line_text, faults[1] AS reason FROM ($judged_records) WHERE faults <> []
