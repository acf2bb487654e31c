WITH records AS (SELECT * FROM raw_transactions), checks AS (
    SELECT received_at::DATE AS received_date, faults, unnest([
        'malformed', 'missing_required', 'bad_quantity', 'bad_price', 'bad_discount',
        'bad_timestamp'
    ]) AS rule_name
    FROM ($judged_records)
)
SELECT received_date, rule_name, count(*) AS records,
    count(*) FILTER (contains(faults, rule_name)) AS failed,
    count(*) FILTER (faults = [rule_name]) AS failed_alone,
    failed / count(*) AS failure_rate
FROM checks
GROUP BY received_date, rule_name
