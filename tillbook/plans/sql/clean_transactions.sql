SELECT * EXCLUDE (received_at) FROM ($valid_transactions)
