SELECT * EXCLUDE (received_at), received_at
FROM ($valid_transactions)
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at DESC, customer_id DESC, event_ts DESC, region DESC NULLS LAST,
        country DESC NULLS LAST, product_id DESC NULLS LAST, product_category DESC NULLS LAST,
        quantity DESC, unit_price DESC, discount_pct DESC, payment_method DESC NULLS LAST,
        status DESC NULLS LAST
)
