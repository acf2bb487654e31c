-- The relation `records` with each record's event time and the list of rules that it breaks.
SELECT *, list_filter([
    if(_corrupt_record IS NULL, NULL, 'malformed'),
    if(transaction_id IS NULL OR customer_id IS NULL OR event_ts IS NULL, 'missing_required', NULL),
    if(quantity > 0, NULL, 'bad_quantity'),
    if(unit_price >= 0 OR isnan(unit_price), NULL, 'bad_price'),
    if(discount_pct BETWEEN 0 AND 1 AND NOT isnan(discount_pct), NULL, 'bad_discount'),
    if(event_ts IS NOT NULL AND event_time IS NULL, 'bad_timestamp', NULL)
], lambda fault: fault IS NOT NULL) AS faults
FROM (
    SELECT *, CASE WHEN regexp_full_match(event_ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d')
        THEN try_strptime(event_ts, '%Y-%m-%dT%H:%M:%S') END AS event_time
    FROM records
)
