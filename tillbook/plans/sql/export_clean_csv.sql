-- Every value survives, except that empty text comes back as null.
SELECT nullif(COLUMNS('^(transaction_id|customer_id|event_ts|region|country|product_.*)'), ''),
    quantity, unit_price, discount_pct, nullif(COLUMNS('^(payment_method|status)'), '')
FROM ($valid_transactions)
