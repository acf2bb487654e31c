SELECT DISTINCT correction_id, transaction_id, event_time, corrected_at,
    (epoch_us(corrected_at) - epoch_us(event_time)) // 1000000 AS seconds_to_refund
FROM ($valid_transactions) purchase JOIN transaction_corrections notice USING (transaction_id)
WHERE purchase.status = 'completed' AND notice.status = 'refunded' AND change_type = 'restate'
    AND corrected_at BETWEEN event_time AND event_time + INTERVAL 720 HOUR
