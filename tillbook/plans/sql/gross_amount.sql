SELECT transaction_id, quantity, unit_price, gross_amount FROM ($valid_transactions)
