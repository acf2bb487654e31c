SELECT transaction_id, gross_amount, discount_pct, net_amount FROM ($valid_transactions)
