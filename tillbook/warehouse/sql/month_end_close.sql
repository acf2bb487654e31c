WITH records AS (
    SELECT *, NULL::VARCHAR AS _corrupt_record FROM transaction_corrections
), entries AS (
    SELECT * RENAME (received_at AS known_at), 'deliver' AS change_type FROM ($valid_transactions)
    UNION ALL BY NAME
    SELECT * RENAME (corrected_at AS known_at) FROM ($cleaned_records) WHERE change_type = 'restate'
    UNION ALL BY NAME
    SELECT transaction_id, correction_id, corrected_at AS known_at, change_type FROM records
    WHERE change_type = 'void' AND transaction_id IS NOT NULL
), closes AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(known_at)) - INTERVAL 1 MONTH, DATE '2024-04-01', INTERVAL 1 MONTH
    ))::DATE AS closing_month
    FROM entries
), standing AS (
    SELECT *, date_trunc('month', event_date)::DATE AS event_month
    FROM closes
    JOIN entries ON known_at < closing_month + INTERVAL 1 MONTH + INTERVAL 5 DAY
    QUALIFY 1 = row_number() OVER (
        PARTITION BY closing_month, transaction_id
        ORDER BY known_at DESC, correction_id DESC NULLS LAST, customer_id DESC, event_ts DESC,
            region DESC NULLS LAST, country DESC NULLS LAST, product_id DESC NULLS LAST,
            product_category DESC NULLS LAST, quantity DESC, unit_price DESC, discount_pct DESC,
            payment_method DESC NULLS LAST, status DESC NULLS LAST
    )
), books AS (
    SELECT closing_month, event_month, region, status, count(*) AS n, sum(quantity) AS units,
        sum(round(net_amount * 100)) AS cents
    FROM standing
    WHERE change_type <> 'void' AND isfinite(gross_amount) AND event_month <= closing_month
    GROUP BY ALL
), sides AS (
    SELECT *, 1 AS sign FROM books
    UNION ALL
    SELECT * REPLACE ((closing_month + INTERVAL 1 MONTH)::DATE AS closing_month), -1 FROM books
)
SELECT closing_month, event_month, region, status, event_month < closing_month AS is_adjustment,
    sum(if(sign = 1, n, 0))::BIGINT AS transaction_count,
    sum(if(sign = 1, units, 0))::BIGINT AS units_sold,
    sum(if(sign = 1, cents, 0)) / 100 AS net_revenue,
    sum(sign * n)::BIGINT AS count_change, sum(sign * units)::BIGINT AS units_change,
    sum(sign * cents) / 100 AS net_change
FROM sides
WHERE closing_month <= DATE '2024-04-01'
GROUP BY ALL
HAVING count_change <> 0 OR units_change <> 0 OR net_change <> 0
