SELECT transaction_id, event_ts, event_time FROM ($valid_transactions)
