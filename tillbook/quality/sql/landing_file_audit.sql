WITH records AS ($landed_records), files AS (
    SELECT file_name, arg_min(line_text, line_no) FILTER (trim(line_text, ' ') <> '') AS header
    FROM landing_lines
    GROUP BY file_name
), counted AS (
    SELECT file_name,
        header IS NOT DISTINCT FROM 'transaction_id,customer_id,event_ts,region,country,product_id,'
            || 'product_category,quantity,unit_price,discount_pct,payment_method,status'
            AS header_ok,
        count(line_no) AS records,
        count(_corrupt_record) AS malformed_records,
        count(*) FILTER (faults = []) AS valid_records,
        min(event_time::DATE) FILTER (faults = []) AS first_event_date,
        max(event_time::DATE) FILTER (faults = []) AS last_event_date
    FROM files LEFT JOIN ($judged_records) USING (file_name)
    GROUP BY file_name, header
)
SELECT *, header_ok AND records > 0 AND valid_records * 10 >= records * 9 AS accepted FROM counted
