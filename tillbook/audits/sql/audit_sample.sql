SELECT transaction_id, date_trunc('month', event_date)::DATE AS event_month, region,
    (row_number() OVER (
        PARTITION BY event_month, region ORDER BY sha256('audit-1:' || transaction_id)
    ))::INTEGER AS draw_no,
    customer_id, net_amount, count(*) OVER (PARTITION BY event_month, region) AS stratum_size,
    stratum_size / least(stratum_size, 25) AS weight
FROM ($latest_transactions)
QUALIFY draw_no <= 25
