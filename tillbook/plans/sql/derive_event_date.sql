SELECT transaction_id, event_ts, event_date FROM ($valid_transactions)
