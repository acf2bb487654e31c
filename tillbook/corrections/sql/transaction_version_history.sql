SELECT transaction_id, version_no, correction_id, valid_from, valid_to,
    valid_to IS NULL AS is_current, customer_id, event_date, country, status, quantity, net_amount
FROM ($ordered_entries)
WHERE change_type <> 'void'
